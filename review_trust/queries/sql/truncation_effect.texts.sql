SELECT review_body FROM body_pieces
