SELECT uid, ms AS visit_ms, url, host AS domain,
       epoch_ms(ms)::DATE AS day,
       lower(strftime(epoch_ms(ms), '%a')) AS weekday,
       hour(epoch_ms(ms))::INT AS hour,
       CASE WHEN hour BETWEEN 9 AND 17 THEN 'work' WHEN hour >= 18 THEN 'evening' ELSE 'night' END AS daypart
FROM {{weblog_visits}}
