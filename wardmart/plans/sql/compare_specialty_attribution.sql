WITH attributed AS (
    SELECT unnest(['loaded', 'current', 'historical']) AS basis,
           unnest([f.specialty_id, c.specialty_id, h.specialty_id]) AS specialty_id, allowed_amount
    FROM facts f LEFT JOIN current_providers c ON c.provider_id = f.source_provider_id
    LEFT JOIN providers_at_admission h USING (encounter_id)
)
SELECT basis, coalesce(s.specialty_name, 'Unknown Specialty') AS specialty_name,
       count(*) AS encounter_count, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed
FROM attributed LEFT JOIN specialties s USING (specialty_id) GROUP BY 1, 2
