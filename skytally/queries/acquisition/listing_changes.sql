WITH stamps AS (SELECT url, name, age, max(stamp) AS stamp FROM csv_entries GROUP BY ALL)
SELECT url AS folder_url, name,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed'
            ELSE 'modified' END AS change,
       o.stamp AS old_stamp, n.stamp AS new_stamp
FROM (FROM stamps WHERE age = 2) o FULL JOIN (FROM stamps WHERE age = 1) n USING (url, name)
WHERE o.stamp IS DISTINCT FROM n.stamp
