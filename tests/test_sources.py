"""Raw tables read from CSV exports equal the Parquet originals: quoted
commas, quotes, line breaks, entities and nulls survive."""

import tempfile

import pytest

from sparkrec.sources.tables import SCHEMAS, read_table, write_csv


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_csv_round_trip(spark, odd, name):
    original = read_table(spark, odd, name)
    folder = tempfile.mkdtemp(prefix="sparkrec-csv-")
    write_csv(original, f"{folder}/{name}.csv")
    back = read_table(spark, folder, name, fmt="csv")
    assert back.schema == original.schema
    assert original.exceptAll(back).count() == 0
    assert back.exceptAll(original).count() == 0
