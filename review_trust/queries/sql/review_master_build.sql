SELECT * EXCLUDE (arrived_at, helpful_fence, total_fence, unclipped_votes) FROM clean
