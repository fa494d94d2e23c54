"""Queries over employee and department lines, and the user and employee tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import staff as S
from tallyloom.plans.sql_common import WS, WS_CHARS
from tallyloom.sources.tables import read_table


def _employees(spark: SparkSession, tables: str) -> DataFrame:
    return S.parse_employee_lines(read_table(spark, tables, "emp_lines")).accepted


def _departments(spark: SparkSession, tables: str) -> DataFrame:
    return S.department_names(read_table(spark, tables, "dept_lines"))


EMP_SQL = f"""
SELECT line_id, line, f[1] AS id, f[2] AS name, f[3] AS dept_id FROM (
  SELECT line_id, line, regexp_split_to_array(trim(line, {WS_CHARS}), '{WS}+') AS f FROM emp_lines)
WHERE len(f) >= 2"""
DEP_SQL = f"""
SELECT f[1] AS dept_id, max_by(f[2], line_id) AS dept_name FROM (
  SELECT line_id, regexp_split_to_array(trim(line, {WS_CHARS}), '{WS}+') AS f FROM dept_lines)
WHERE len(f) >= 2 GROUP BY 1"""
JOINED_SQL = f"SELECT e.*, d.dept_name FROM ({EMP_SQL}) e LEFT JOIN ({DEP_SQL}) d USING (dept_id)"


def department_lookup_broadcast(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct employee line with its department name (broadcast lookup)."""
    joined = S.lookup_join(_employees(spark, tables), _departments(spark, tables), "broadcast")
    return joined.select("line", "dept_name").distinct()


DEPARTMENT_LOOKUP_BROADCAST_SQL = f"SELECT DISTINCT line, dept_name FROM ({JOINED_SQL})"


def department_lookup_shuffle(spark: SparkSession, tables: str) -> DataFrame:
    """(id, name, dept_name) for every accepted employee line (shuffle join)."""
    joined = S.lookup_join(_employees(spark, tables), _departments(spark, tables), "shuffle")
    return joined.select("id", "name", "dept_name")


DEPARTMENT_LOOKUP_SHUFFLE_SQL = f"SELECT id, name, dept_name FROM ({JOINED_SQL})"


def department_headcounts(spark: SparkSession, tables: str) -> DataFrame:
    """Employee lines and distinct employee ids per department name."""
    joined = S.lookup_join(_employees(spark, tables), _departments(spark, tables))
    per_id = joined.groupBy("dept_name", "id").agg(F.count(F.lit(1)).alias("c"))
    return per_id.groupBy("dept_name").agg(F.sum("c").cast("bigint").alias("employees"),
                                           F.count(F.lit(1)).alias("distinct_ids"))


DEPARTMENT_HEADCOUNTS_SQL = (f"SELECT dept_name, count(*) AS employees, count(DISTINCT id) "
                             f"AS distinct_ids FROM ({JOINED_SQL}) GROUP BY dept_name")


def tagged_line_union(spark: SparkSession, tables: str) -> DataFrame:
    """Employee and department lines in one table, tagged 'emp' or 'dep'."""
    cols = ["line_id", "line"]
    return S.tagged_union({"emp": read_table(spark, tables, "emp_lines").select(*cols),
                           "dep": read_table(spark, tables, "dept_lines").select(*cols)})


TAGGED_LINE_UNION_SQL = ("SELECT 'emp' AS source, line_id, line FROM emp_lines UNION ALL "
                         "SELECT 'dep', line_id, line FROM dept_lines")


def filter_users(spark: SparkSession, tables: str) -> DataFrame:
    """User rows with age above 10, every matching row kept."""
    return read_table(spark, tables, "user_accounts").where(F.col("age") > 10).select(
        "id", "name", "age")


FILTER_USERS_SQL = "SELECT id, name, age FROM user_accounts WHERE age > 10"


def dedupe_users_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """One user row per id: the smallest by name, then age (NULLs first)."""
    return S.smallest_row_per_key(read_table(spark, tables, "user_accounts"), ["id"],
                                  ["name", "age"])


def _first_row_per_id_sql(where: str) -> str:
    return f"""
SELECT id, name, age FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY name NULLS FIRST, age NULLS FIRST) AS rn
  FROM user_accounts {where}) WHERE rn = 1"""


DEDUPE_USERS_BY_ID_SQL = _first_row_per_id_sql("")


def copy_adult_users(spark: SparkSession, tables: str) -> DataFrame:
    """Users with age above 10, one row per id, as copied into the backup table."""
    adults = read_table(spark, tables, "user_accounts").where(F.col("age") > 10)
    return S.smallest_row_per_key(adults, ["id"], ["name", "age"])


COPY_ADULT_USERS_SQL = _first_row_per_id_sql("WHERE age > 10")


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return S.parse_employee_records(read_table(spark, tables, "employee_records")).accepted


RECORDS_SQL = f"""
SELECT TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS age,
       TRY_CAST(f[4] AS INTEGER) AS department FROM (
  SELECT regexp_split_to_array(trim(content, {WS_CHARS}), '{WS}+') AS f FROM employee_records)
WHERE len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+')
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL"""
SURVIVORS_SQL = f"""
SELECT id, min(name) AS name, min(age) AS age, min(department) AS department FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY name, age, department) AS rn
  FROM ({RECORDS_SQL})) WHERE rn = 1 GROUP BY id"""


def load_employee_records(spark: SparkSession, tables: str) -> DataFrame:
    """One parsed employee record per id, as inserted into the employee table."""
    return S.surviving_records(_records(spark, tables))


LOAD_EMPLOYEE_RECORDS_SQL = SURVIVORS_SQL


def upsert_employee_records(spark: SparkSession, tables: str) -> DataFrame:
    """The employee table after merging the surviving records by id."""
    return S.upsert_by_id(read_table(spark, tables, "employees"),
                          S.surviving_records(_records(spark, tables)))


UPSERT_EMPLOYEE_RECORDS_SQL = f"""
SELECT id, name, age, department FROM employees WHERE id NOT IN (SELECT id FROM ({SURVIVORS_SQL}))
UNION ALL SELECT * FROM ({SURVIVORS_SQL})"""


def _outside_department_two(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "employees").where(F.col("department") != 2)


def export_employees_by_age(spark: SparkSession, tables: str) -> DataFrame:
    """One employee per age outside department 2 (smallest id, name, department),
    ascending by age with the NULL age first.

    This keeps a single row per age on purpose; use ``export_all_employees``
    to export every employee.
    """
    rows = S.smallest_row_per_key(_outside_department_two(spark, tables), ["age"],
                                  ["id", "name", "department"])
    return S.export_order(rows.select("id", "name", "age", "department"))


EXPORT_EMPLOYEES_BY_AGE_SQL = """
SELECT id, name, age, department FROM (
  SELECT *, row_number() OVER (PARTITION BY age ORDER BY id, name NULLS FIRST, department NULLS FIRST) AS rn
  FROM employees WHERE department <> 2) WHERE rn = 1 ORDER BY age NULLS FIRST"""


def export_all_employees(spark: SparkSession, tables: str) -> DataFrame:
    """Every employee outside department 2, ascending by age (NULL first)."""
    return S.export_order(_outside_department_two(spark, tables).select(
        "id", "name", "age", "department"))


EXPORT_ALL_EMPLOYEES_SQL = ("SELECT id, name, age, department FROM employees "
                            "WHERE department <> 2 ORDER BY age NULLS FIRST")


def employee_feed_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """What loading the delivered records would add or change, and who is missing from them."""
    return S.reconcile_records(read_table(spark, tables, "employees"), _records(spark, tables))


EMPLOYEE_FEED_RECONCILIATION_SQL = f"""
WITH old AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY name NULLS FIRST, age NULLS FIRST, department NULLS FIRST) AS rn FROM employees)
      WHERE rn = 1),
     new AS ({SURVIVORS_SQL}),
     pairs AS (SELECT coalesce(o.id, n.id) AS id, o.id IS NULL AS added, n.id IS NULL AS missing,
        list_filter([CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
                     CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
                     CASE WHEN o.department IS DISTINCT FROM n.department THEN 'department' END],
                    lambda f: f IS NOT NULL) AS differing
      FROM old o FULL JOIN new n ON o.id = n.id)
SELECT id, CASE WHEN added THEN 'added' WHEN missing THEN 'missing' WHEN len(differing) > 0 THEN 'changed'
                ELSE 'same' END AS status,
       CASE WHEN added OR missing THEN []::VARCHAR[] ELSE differing END AS changed FROM pairs"""
