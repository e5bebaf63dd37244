-- Every order line with its parsed time and day, null where the text is not a valid time.
SELECT *, order_time::DATE AS order_date
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(order_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                AND NOT contains(order_ts, '/0000 ')
            THEN try_strptime(order_ts, '%m/%d/%Y %H:%M') END AS order_time
    FROM order_lines
)
