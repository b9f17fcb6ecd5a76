from wharf.functions.masks import mask_email
from wharf.operators import governance

# Made-up staged HR lines for the test: every value is invented.
GOOD = "Ann,Lee,ann.lee@x.example,F,900-00-0001,1 Road,Town,ZZ-01,01234,40,1985-02-28,ZZ00,Gold,0123,01/30,Clerk,50000,BA,Acme,700,Co"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def test_email_mask_cases(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([("a@b@host.example",), ("@only.example",), ("plain",), (None,), ("x\ny@z.example",)],
                               "email string")
    got = [r[0] for r in df.select(mask_email(df.email, "DATA_SCIENCE")).collect()]
    assert got == ["*****@host.example", "@only.example", "plain", None, "*****@z.example"]
    same = [r[0] for r in df.select(mask_email(df.email, "HR_ADMIN")).collect()]
    assert same == [r[0] for r in df.collect()]


def test_segment_row_filter_is_a_subset_without_duplicates(spark):
    customers = spark.createDataFrame(
        [(1, "AUTOMOBILE"), (2, "FURNITURE"), (3, None), (4, "automobile"), (5, "MACHINERY")],
        "c_custkey bigint, c_mktsegment string")
    doubled = governance.segment_mapping(spark, governance.SEGMENT_MAPPING + governance.SEGMENT_MAPPING)
    got = lambda role: sorted(r.c_custkey for r in governance.segment_row_filter(customers, role, doubled).collect())
    assert got("SALES_ANALYST") == [1, 5]
    assert got("PRODUCT_MANAGER") == [1, 2, 3, 4, 5]
    assert got("NOBODY") == []


def test_tags_reject_values_outside_allowed_list(spark):
    assignments = spark.createDataFrame(
        [("t", None, "cost_center", "HR"), ("t", "a", "cost_center", "hr"), ("t", "b", "security_classification", "public")],
        governance.TAG_SCHEMA)
    got = governance.accepted_tags(assignments, governance.allowed_tag_values(spark)).collect()
    assert sorted((r.column_name or "", r.value) for r in got) == [("", "HR"), ("b", "public")]
