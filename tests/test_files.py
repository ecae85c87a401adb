import gzip
import os

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tidewater.plans.workloads import protocol_counts, sampled_group_max
from tidewater.sources.files import load_csv_typed, scan_shard_files, write_csv, write_text
from tidewater.sources.tables import read_csv, read_csv_lenient

SCHEMA = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                     StructField("amount", DoubleType())])


def test_typed_csv_load_quarantines(spark, tmp_path):
    # Made-up files for the test; the second holds a value that is not a number.
    (tmp_path / "a.csv").write_text("id,name,amount\n1,x,2.5\n2,y,3\n")
    (tmp_path / "b.csv").write_text("ident;label;amt\n3;z;oops\n")
    good, bad = load_csv_typed(spark, [str(tmp_path / "a.csv")], SCHEMA)
    assert sorted(r.id for r in good.collect()) == [1, 2] and bad.count() == 0
    good, bad = load_csv_typed(spark, [str(tmp_path / "b.csv")], SCHEMA, sep=";")
    assert good.count() == 0 and bad.first().amount == "oops"


def test_lenient_csv_skips_long_lines(spark, tmp_path):
    # Made-up lines: one too long, one short (padded with NULL), one short with separators inside quotes.
    (tmp_path / "c.csv").write_text('id,name,amount\n1,x,2.0\n2,y,3.0,extra\n3,z\n4,"a,b,c"\n')
    got, skipped = read_csv_lenient(spark, str(tmp_path / "c.csv"), SCHEMA)
    got = got.orderBy("id").collect()
    assert [r.id for r in got] == [1, 3, 4] and got[1].amount is None and got[2].name == "a,b,c"
    assert [r.record for r in skipped.collect()] == ["2,y,3.0,extra"]
    assert read_csv(spark, str(tmp_path / "c.csv")).count() == 4


def test_shard_files_chosen_by_name(spark, tmp_path):
    for year in ("2019", "2020", "2021", "2022"):
        spark.createDataFrame([(int(year), 1.0)], "y int, v double").write.parquet(str(tmp_path / f"gsod{year}.parquet"))
    got = scan_shard_files(spark, str(tmp_path / "gsod"), "2020", "2021")
    assert sorted(r._table_suffix for r in got.collect()) == ["2020", "2021"]


def test_protocol_counts_from_gzip(spark, tmp_path):
    # Made-up access-log lines for the test.
    lines = ["10.0.0.1 GET /a HTTP/1.1", "10.0.0.2 GET /b HTTP/2", "10.0.0.3 POST /c HTTP/1.1", ""]
    with gzip.open(tmp_path / "log.gz", "wt") as f:
        f.write("\n".join(lines))
    out = str(tmp_path / "counts")
    got = {r.protocol: r.n for r in protocol_counts(spark, str(tmp_path / "log.gz"), 3, out, partitions=4).collect()}
    assert got == {"HTTP/1.1": 2, "HTTP/2": 1}
    assert any(n.endswith(".csv") for n in os.listdir(out))


def test_sampled_group_max(spark, tmp_path):
    # Made-up companies with text valuations.
    rows = [(i, "ai" if i % 2 else "fin", f"${i}B", 2000 + i) for i in range(40)]
    df = spark.createDataFrame(rows, "id int, industry string, valuation string, founded int")
    got = sampled_group_max(df, "industry", 10, ["id"], 3, {"top_valuation": "valuation", "latest": "founded"},
                            amount_cols=["valuation"])
    assert got.count() <= 2
    assert all(r.top_valuation <= 39 for r in got.collect())
    write_csv(got, str(tmp_path / "g"))
    write_text(got, str(tmp_path / "t"))
    assert spark.read.text(str(tmp_path / "t")).count() == got.count()


def test_nested_json_and_tables(spark, tmp_path):
    import datetime as dt
    import json

    from pyspark.sql import functions as F

    from tidewater.sources.files import scan_partition
    from tidewater.sources.tables import read_json
    from tidewater.sources.warehouse import ensure_table, read_as_of, replace_table_as, unique_name

    # Made-up race results, one document spread over several lines.
    doc = [{"race": "800M", "participants": [{"name": "A", "splits": [23.2, 26.1]}, {"name": "B", "splits": []}]},
           {"race": "1500M", "participants": None}]
    (tmp_path / "races.json").write_text(json.dumps(doc, indent=2))
    schema = "race string, participants array<struct<name:string, splits:array<double>>>"
    races = read_json(spark, str(tmp_path / "races.json"), schema=schema, multiline=True)
    assert races.count() == 2
    assert races.select(F.explode("participants")).count() == 2

    name = unique_name("typed")
    ensure_table(spark, name, races.schema, str(tmp_path / "t1"))
    ensure_table(spark, name, races.schema, str(tmp_path / "t2"), replace=True)
    assert spark.table(name).count() == 0

    days = spark.createDataFrame([(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 1, 2), 2.0)], "d date, v double")
    part = unique_name("days")
    replace_table_as(spark, part, days, str(tmp_path / "p"), partition_cols=["d"])
    assert [r.v for r in scan_partition(spark, part, "d", dt.date(2024, 1, 2)).collect()] == [2.0]
    assert scan_partition(spark, part, "d", dt.date(2024, 1, 3)).count() == 0

    log = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 10)), (2, dt.datetime(2024, 1, 1, 12))],
                                "id int, ingested_at timestamp")
    assert [r.id for r in read_as_of(log, "ingested_at", dt.datetime(2024, 1, 1, 11)).collect()] == [1]
