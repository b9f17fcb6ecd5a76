-- Tag assignments on employee_detail whose values are in the tags' allowed lists.
SELECT * FROM (VALUES
    ('employee_detail', NULL, 'cost_center', 'HR'),
    ('employee_detail', 'email', 'security_classification', 'sensitive'),
    ('employee_detail', 'ssn', 'security_classification', 'confidential'),
    ('employee_detail', 'iban', 'security_classification', 'confidential'),
    ('employee_detail', 'salary', 'security_classification', 'sensitive'),
    ('employee_detail', 'cc', 'security_classification', 'confidential'),
    ('employee_detail', 'first_name', 'security_classification', 'sensitive'),
    ('employee_detail', 'last_name', 'security_classification', 'sensitive')
) AS t(table_name, column_name, tag, value)
