"""The command line runs the file report job end to end."""

from __future__ import annotations

from fareline.__main__ import main
from fareline.plans import reports


def test_ingest_export_from_csv(spark, data_root, scratch):
    from fareline.sources import files

    export = files.read(spark, str(data_root / "sf0.001" / "sales_export.parquet"))
    files.write(export, f"{scratch}/csv", "csv", options={"multiLine": "true"})
    main(["ingest-export", f"{scratch}/csv", f"{scratch}/typed"])
    typed = files.read(spark, f"{scratch}/typed")
    assert typed.count() == export.count()
    assert typed.schema.simpleString().startswith("struct<sold_at:timestamp_ntz,sales:decimal(10,2)")
