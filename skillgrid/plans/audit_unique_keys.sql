-- Key values present in more than one row of the warehouse's primary and unique keys.
SELECT 'job_roles' AS table_name, 'id' AS key_name, id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences
FROM job_roles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'job_roles', 'role_code', role_code, count(*)::BIGINT FROM job_roles WHERE role_code IS NOT NULL GROUP BY role_code HAVING count(*) > 1
UNION ALL SELECT 'job_roles', 'role_name', role_name, count(*)::BIGINT FROM job_roles WHERE role_name IS NOT NULL GROUP BY role_name HAVING count(*) > 1
UNION ALL SELECT 'skill_catalog', 'id', id::VARCHAR, count(*)::BIGINT FROM skill_catalog WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'skill_catalog', 'skill_slug', skill_slug, count(*)::BIGINT FROM skill_catalog WHERE skill_slug IS NOT NULL GROUP BY skill_slug HAVING count(*) > 1
UNION ALL SELECT 'vacancies', 'id', id::VARCHAR, count(*)::BIGINT FROM vacancies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'vacancies', 'natural_key', source_name || '|' || source_vacancy_id, count(*)::BIGINT FROM vacancies
  WHERE source_name IS NOT NULL AND source_vacancy_id IS NOT NULL GROUP BY source_name, source_vacancy_id HAVING count(*) > 1
UNION ALL SELECT 'salary_info', 'vacancy_id', vacancy_id::VARCHAR, count(*)::BIGINT FROM salary_info WHERE vacancy_id IS NOT NULL GROUP BY vacancy_id HAVING count(*) > 1
UNION ALL SELECT 'vacancy_skills', 'link', vacancy_id::VARCHAR || '|' || skill_id::VARCHAR, count(*)::BIGINT FROM vacancy_skills
  WHERE vacancy_id IS NOT NULL AND skill_id IS NOT NULL GROUP BY vacancy_id, skill_id HAVING count(*) > 1
UNION ALL SELECT 'raw_source_metadata', 'id', id::VARCHAR, count(*)::BIGINT FROM raw_source_metadata WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'raw_source_metadata', 'vacancy_id', vacancy_id::VARCHAR, count(*)::BIGINT FROM raw_source_metadata WHERE vacancy_id IS NOT NULL GROUP BY vacancy_id HAVING count(*) > 1
