"""Governed views that follow the session's role.

The masks and the row filter are SQL functions that read the role from a session
variable, so a view is defined once and shows each role what it may see. The role is
a constant while a query is planned: masks fold away for roles that see the
values, and the row filter reaches the scan. A DataFrame made from a view keeps
the role that was set when it was made.

With no role set, employees are masked and no customer is visible.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wharf.functions.masks import MASKED_TEXT, UNMASKED_ROLES
from wharf.operators.governance import EMPLOYEE_MASKS, ROW_FILTER_BYPASS_ROLE, SEGMENT_MAPPING

ROLE_VARIABLE = "policy_role"


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _texts(values: Iterable[str]) -> str:
    return ", ".join(map(_text, values))


def declare_policies(
    spark: SparkSession,
    unmasked: Iterable[str] = UNMASKED_ROLES,
    segments: Iterable[tuple[str, str]] = SEGMENT_MAPPING,
    bypass_role: str = ROW_FILTER_BYPASS_ROLE,
) -> None:
    """Declare the role variable, unset, and the policy functions for this session."""
    by_role: dict[str, list[str]] = {}
    for role, segment in segments:
        by_role.setdefault(role, []).append(segment)
    visible = [f"{ROLE_VARIABLE} = {_text(bypass_role)}"]
    visible += [f"({ROLE_VARIABLE} = {_text(role)} AND segment IN ({_texts(found)}))" for role, found in by_role.items()]
    functions = {
        "sees_personal_data() RETURNS BOOLEAN": f"coalesce({ROLE_VARIABLE} IN ({_texts(unmasked)}), false)",
        "governed_email(value STRING) RETURNS STRING": "if(sees_personal_data(), value, regexp_replace(value, '(?s)^.+@', '*****@'))",
        "governed_constant(value STRING) RETURNS STRING": f"if(sees_personal_data(), value, {_text(MASKED_TEXT)})",
        "governed_number(value DECIMAL(38,0)) RETURNS DECIMAL(38,0)": "if(sees_personal_data(), value, 0)",
        "sees_segment(segment STRING) RETURNS BOOLEAN": " OR ".join(visible),
    }
    spark.sql(f"DECLARE OR REPLACE VARIABLE {ROLE_VARIABLE} STRING")
    for head, body in functions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {head} RETURN {body}")


def define_employee_view(employees: DataFrame, view: str = "governed_employees", bindings: dict[str, str] | None = None) -> None:
    """A view of the employee rows with the policy of each bound column."""
    bindings = EMPLOYEE_MASKS if bindings is None else bindings
    employees.createOrReplaceTempView(f"{view}_source")
    columns = [f"governed_{bindings[c]}(`{c}`) AS `{c}`" if c in bindings else f"`{c}`" for c in employees.columns]
    employees.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT {', '.join(columns)} FROM {view}_source")


def define_customer_view(customers: DataFrame, view: str = "governed_customers", segment: str = "c_mktsegment") -> None:
    """A view of the customer rows whose market segment the role may see."""
    customers.createOrReplaceTempView(f"{view}_source")
    customers.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM {view}_source WHERE sees_segment(`{segment}`)"
    )


def set_role(spark: SparkSession, role: str | None) -> None:
    """Set the session's role for all governed views read from now on; None unsets it."""
    spark.sql(f"SET VAR {ROLE_VARIABLE} = {'NULL' if role is None else _text(role)}")
