SELECT index_month, count(last_step) AS diagnosed,
       count(*) FILTER (WHERE last_step >= 2) AS exposed,
       count(*) FILTER (WHERE last_step = 3) AS aged,
       CAST(sum(aged) OVER (ORDER BY index_month) AS BIGINT) AS aged_so_far
FROM (SELECT make_date(2009, range, 1) AS index_month FROM range(1, 13))
LEFT JOIN progress ON month(index_date) = month(index_month)
GROUP BY index_month
