"""Views over named tables, and reports that read tables by name. All rows are made up for these tests."""

from uuid import uuid4

from wharf.operators import tables
from wharf.plans import sales


def test_a_view_hides_columns_and_rows(spark, scratch):
    name = f"people_{uuid4().hex[:8]}"
    tables.create_table(spark, name, "id INT, `full name` STRING, ssn STRING", f"{scratch}/people")
    tables.insert_rows(spark.createDataFrame([(1, "Ann", "900-1"), (2, None, None)], "id int, `full name` string, ssn string"), name)
    view = tables.create_view(spark, f"{name}_vw", name, hidden={"ssn": "it's \\ hidden"})
    assert {tuple(r) for r in view.collect()} == {(1, "Ann", "it's \\ hidden"), (2, None, "it's \\ hidden")}
    # Made anew with other columns; it follows its table.
    tables.create_view(spark, f"{name}_vw", name, ["full name"], where="id > 1")
    tables.insert_rows(spark.createDataFrame([(3, "Eve")], "id int, `full name` string"), name)
    assert {tuple(r) for r in spark.table(f"{name}_vw").collect()} == {(None,), ("Eve",)}


def test_reports_read_tables_by_name(spark, data_root):
    schema = f"sales_{uuid4().hex[:8]}"
    for folder in ("sf0.001", "odd"):  # the names follow the folder given last
        folder = str(data_root / folder)
        assert sales.named_table_kpis(spark, folder, schema, period="all").first() == sales.sales_kpis(spark, folder, period="all").first()
        assert sales.top_cities(spark, f"schema:{schema}").collect() == sales.top_cities(spark, folder).collect()
