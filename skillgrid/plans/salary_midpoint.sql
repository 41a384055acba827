-- Stored salary midpoint: mean of both bounds to the cent (half away from zero), else the bound present.
SELECT vacancy_id, salary_from, salary_to,
       (CASE WHEN salary_from IS NOT NULL AND salary_to IS NOT NULL THEN
          sign((salary_from * 100)::BIGINT + (salary_to * 100)::BIGINT)
          * ((abs((salary_from * 100)::BIGINT + (salary_to * 100)::BIGINT) + 1) // 2) / 100.0
        ELSE coalesce(salary_from, salary_to) END)::DECIMAL(12,2) AS salary_mid
FROM salary_info
