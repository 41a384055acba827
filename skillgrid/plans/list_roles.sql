-- Every stored role with its place in name order (binary), then code.
SELECT role_code, role_name,
       row_number() OVER (ORDER BY role_name, role_code)::BIGINT AS position
FROM job_roles
