SELECT uid,
       count(*) FILTER (weekday = 1) AS web_day_mon,
       count(*) FILTER (weekday = 2) AS web_day_tue,
       count(*) FILTER (weekday = 3) AS web_day_wed,
       count(*) FILTER (weekday = 4) AS web_day_thu,
       count(*) FILTER (weekday = 5) AS web_day_fri,
       count(*) FILTER (weekday = 6) AS web_day_sat,
       count(*) FILTER (weekday = 7) AS web_day_sun,
       count(*) FILTER (hour = 0) AS web_hour_0,
       count(*) FILTER (hour = 1) AS web_hour_1,
       count(*) FILTER (hour = 2) AS web_hour_2,
       count(*) FILTER (hour = 3) AS web_hour_3,
       count(*) FILTER (hour = 4) AS web_hour_4,
       count(*) FILTER (hour = 5) AS web_hour_5,
       count(*) FILTER (hour = 6) AS web_hour_6,
       count(*) FILTER (hour = 7) AS web_hour_7,
       count(*) FILTER (hour = 8) AS web_hour_8,
       count(*) FILTER (hour = 9) AS web_hour_9,
       count(*) FILTER (hour = 10) AS web_hour_10,
       count(*) FILTER (hour = 11) AS web_hour_11,
       count(*) FILTER (hour = 12) AS web_hour_12,
       count(*) FILTER (hour = 13) AS web_hour_13,
       count(*) FILTER (hour = 14) AS web_hour_14,
       count(*) FILTER (hour = 15) AS web_hour_15,
       count(*) FILTER (hour = 16) AS web_hour_16,
       count(*) FILTER (hour = 17) AS web_hour_17,
       count(*) FILTER (hour = 18) AS web_hour_18,
       count(*) FILTER (hour = 19) AS web_hour_19,
       count(*) FILTER (hour = 20) AS web_hour_20,
       count(*) FILTER (hour = 21) AS web_hour_21,
       count(*) FILTER (hour = 22) AS web_hour_22,
       count(*) FILTER (hour = 23) AS web_hour_23,
       count(*) FILTER (hour BETWEEN 9 AND 17) / count(*) AS web_fraction_work_hours,
       count(*) FILTER (hour BETWEEN 18 AND 23) / count(*) AS web_fraction_evening_hours
FROM (
    SELECT uid, isodow(epoch_ms(visit.timestamp)) AS weekday, hour(epoch_ms(visit.timestamp)) AS hour
    FROM (SELECT uid, unnest(visits) AS visit FROM weblogs)
)
WHERE uid IS NOT NULL
GROUP BY uid
