-- References to no parent row for the five warehouse foreign keys (nulls are not orphans).
SELECT 'vacancy_role' AS fk_name, role_id AS missing_id, count(*)::BIGINT AS child_rows
FROM vacancies WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM job_roles WHERE id IS NOT NULL) GROUP BY role_id
UNION ALL
SELECT 'salary_vacancy', vacancy_id, count(*)::BIGINT
FROM salary_info WHERE vacancy_id IS NOT NULL AND vacancy_id NOT IN (SELECT id FROM vacancies WHERE id IS NOT NULL) GROUP BY vacancy_id
UNION ALL
SELECT 'link_vacancy', vacancy_id, count(*)::BIGINT
FROM vacancy_skills WHERE vacancy_id IS NOT NULL AND vacancy_id NOT IN (SELECT id FROM vacancies WHERE id IS NOT NULL) GROUP BY vacancy_id
UNION ALL
SELECT 'link_skill', skill_id, count(*)::BIGINT
FROM vacancy_skills WHERE skill_id IS NOT NULL AND skill_id NOT IN (SELECT id FROM skill_catalog WHERE id IS NOT NULL) GROUP BY skill_id
UNION ALL
SELECT 'raw_vacancy', vacancy_id, count(*)::BIGINT
FROM raw_source_metadata WHERE vacancy_id IS NOT NULL AND vacancy_id NOT IN (SELECT id FROM vacancies WHERE id IS NOT NULL) GROUP BY vacancy_id
