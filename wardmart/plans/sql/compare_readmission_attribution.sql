SELECT specialty_name, count(*) AS discharges, count(*) FILTER (is_first) AS followed_count,
       count(*) FILTER (is_second) AS readmitted_count, count(*) FILTER (is_first AND is_second) AS both_count,
       ((followed_count * 100000)::BIGINT // nullif(count(*), 0)::BIGINT * 0.001)::DECIMAL(5, 2) AS followed_rate_pct,
       ((readmitted_count * 100000)::BIGINT // nullif(count(*), 0)::BIGINT * 0.001)::DECIMAL(5, 2) AS readmitted_rate_pct
FROM (SELECT specialty_name,
             encounter_id IN (SELECT earlier_id FROM readmission_links WHERE joins_facts) AS is_first,
             encounter_id IN (SELECT later_id FROM readmission_links WHERE joins_facts) AS is_second
      FROM discharges)
GROUP BY 1
