-- Per stored role: active postings, those with a comparable salary, and their share.
WITH act AS (SELECT id, role_id FROM vacancies WHERE is_active),
sal AS (
  SELECT DISTINCT vacancy_id FROM salary_info
  WHERE currency_code = 'RUB' AND salary_period = 'month' AND coalesce(salary_from, salary_to) IS NOT NULL
),
per_role AS (
  SELECT r.id, r.role_code,
         count(DISTINCT a.id) AS ap,
         count(DISTINCT CASE WHEN s.vacancy_id IS NOT NULL THEN a.id END) AS sp
  FROM job_roles r LEFT JOIN act a ON a.role_id = r.id LEFT JOIN sal s ON s.vacancy_id = a.id
  GROUP BY r.id, r.role_code
)
SELECT role_code, ap::BIGINT AS active_postings, sp::BIGINT AS salary_postings,
       CASE WHEN ap = 0 THEN NULL ELSE (((20000 * sp + ap) // (2 * ap)) / 10000.0)::DOUBLE END AS salary_share
FROM per_role
