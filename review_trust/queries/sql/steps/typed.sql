-- Every raw row with its numbers and its date, where they can be read.
SELECT
    *,
    list_transform([star_rating, helpful_votes, total_votes], lambda text:
        CASE WHEN regexp_full_match(text, '[ \t]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[ \t]*')
            THEN try_cast(regexp_extract(text, '[+-]') || '0'
                || regexp_extract(text, '^[ \t+-]*([0-9]*)', 1) AS INT)
        END
    ) AS numbers,
    CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND review_date >= '0001'
        THEN try_cast(review_date AS DATE)
    END AS written_on
FROM delivered
