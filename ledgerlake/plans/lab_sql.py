"""Reference SQL (DuckDB dialect) for the lab edits, used to test them."""

EMPLOYEE_UPDATE_WHERE_SQL = """
SELECT emp_id, name,
       (CASE WHEN dept = 'Engineering' THEN salary + 500.00 ELSE salary END)::DECIMAL(10,2) AS salary,
       CASE WHEN dept = 'Engineering' THEN 'Platform' ELSE dept END AS dept, email
FROM employees"""

ORDER_STATUS_UPDATE_SQL = """
SELECT order_id, product, amount,
       CASE WHEN status = 'pending' AND amount > 100.00 THEN 'shipped' ELSE status END AS status
FROM shop_orders"""

ORDER_DELETE_WHERE_SQL = """
SELECT order_id, product, amount, status FROM shop_orders WHERE status IS DISTINCT FROM 'cancelled'"""

SALARY_RAISE_SQL = """
SELECT emp_id, name, round(salary + salary * 0.10, 2)::DECIMAL(10,2) AS salary, dept, email
FROM employees"""
