SELECT month, delay_days, count(*) AS n_rows, share_arrived
FROM (SELECT month, (received_at::DATE - day)::INT AS delay_days,
             cume_dist() OVER (PARTITION BY month ORDER BY delay_days) AS share_arrived
      FROM timed)
GROUP BY ALL
