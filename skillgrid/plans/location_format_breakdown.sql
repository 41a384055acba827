-- Active postings per role, country, city and work format, with their share of the role.
WITH active AS (
  SELECT v.id, r.role_code, v.country, v.city, v.work_format
  FROM vacancies v JOIN job_roles r ON v.role_id = r.id WHERE v.is_active
),
counts AS (
  SELECT role_code, country, city, work_format, count(DISTINCT id) AS n FROM active GROUP BY ALL
)
SELECT role_code, country, city, work_format, n::BIGINT AS postings,
       (((20000 * n + sum(n) OVER (PARTITION BY role_code)) // (2 * sum(n) OVER (PARTITION BY role_code))) / 10000.0)::DOUBLE AS role_share
FROM counts
