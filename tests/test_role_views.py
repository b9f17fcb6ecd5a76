"""Governed views that follow the session's role, beside the per-role functions. All people are made up for these tests."""
from decimal import Decimal

import pytest

from wharf.operators import policies

EMPLOYEES = "email string, ssn string, iban string, cc string, salary decimal(38,0), city string"
ROWS = [("ann@x.example", "900-1", "I1", "C1", Decimal(10), "Ayr"), (None, None, None, None, None, None), ("a@b@y.example", "900-2", "I2", "C2", Decimal(20), "Ayr")]
CUSTOMERS = [(1, "AUTOMOBILE"), (2, "BUILDING"), (3, None), (4, "FURNITURE")]


@pytest.fixture()
def views(spark):
    policies.declare_policies(spark)
    policies.define_employee_view(spark.createDataFrame(ROWS, EMPLOYEES))
    policies.define_customer_view(spark.createDataFrame(CUSTOMERS, "c_custkey long, c_mktsegment string"))


def seen(spark):
    return spark.table("governed_employees").collect(), [r.c_custkey for r in spark.table("governed_customers").orderBy("c_custkey").collect()]


def test_one_view_follows_the_role(spark, views):
    masked = [("*****@x.example", *["********"] * 3, 0, "Ayr"), (None, *["********"] * 3, 0, None), ("*****@y.example", *["********"] * 3, 0, "Ayr")]
    expected = {
        None: (masked, []), "HR_ADMIN": (ROWS, []), "PRODUCT_MANAGER": (ROWS, [1, 2, 3, 4]), "SALES_ANALYST": (masked, [1]),
        "SALES_ADMIN": (masked, [1, 2]), "hr_admin": (masked, []), "x' OR '1'='1": (masked, []), "HR_ADMIN ": (masked, []),
    }
    for role in [*expected, *reversed(expected)]:
        policies.set_role(spark, role)
        employees, customers = seen(spark)
        assert ([tuple(r) for r in employees], customers) == expected[role], role


def test_a_read_keeps_its_role(spark, views):
    policies.set_role(spark, "HR_ADMIN")
    before = spark.table("governed_employees")
    policies.set_role(spark, "SALES_ANALYST")
    assert before.first().email == "ann@x.example"
    assert spark.table("governed_employees").first().email == "*****@x.example"
