"""Publishing: a rerun replaces whole hours, and an append leaves the others alone. The readings are made up."""

import pytest
from pyspark.errors.exceptions.base import PySparkException

from turbolife.plans import text_files
from turbolife.schema import CURATED_SCHEMA, PUBLISHED_SCHEMA
from turbolife.session import fresh_folder
from turbolife.sources import published


def curated_rows(spark, places):
    rows = [[f"train_{k}", unit, 5, k + 1, *[0.5] * 3, *[1 if i in (17, 18) else 1.5 for i in range(1, 22)], "2026", "03", day, hour]
            for k, (unit, day, hour) in enumerate(places)]
    return spark.createDataFrame(rows, CURATED_SCHEMA)


def found(df):
    return sorted((r.split, r.day, r.hour, r.cycle) for r in df.collect())


def test_rerun_with_fewer_rows_leaves_no_old_partition(spark):
    path, name = fresh_folder(spark, "published"), "published_" + fresh_folder(spark, "x")[-12:]

    def publish(places, *hours):
        published.write_published(published.published_rows(curated_rows(spark, places), *hours), path, *hours)
        table = published.register_published(spark, path, name, "t")
        rows = found(published.read_published(spark, path))
        assert found(table) == rows
        assert published.read_published(spark, path).columns == PUBLISHED_SCHEMA.names
        return rows

    assert not published.is_published(spark, path)
    first = publish([(1, "09", "08"), (3, "10", "08"), (4, "09", "19")], "08")
    assert first == [("train", "09", "08", 1), ("validation", "10", "08", 2)]
    more = publish([(1, "09", "08"), (2, "11", "19")], "19")
    assert more == [*first[:1], ("train", "11", "19", 2), first[1]]
    assert publish([(2, "09", "08")], "08") == [("train", "09", "08", 1), ("train", "11", "19", 2)]
    assert publish([], "19") == [("train", "09", "08", 1)]
    assert publish([], "08") == []


def test_text_files_outside_arrival_folders_stop_the_job(spark):
    folder = fresh_folder(spark, "plain")
    line = "train_FD001.txt " + " ".join(["1", "1", *["1.5"] * 19, "3", "4", *["1.5"] * 3])
    spark.createDataFrame([(line,)], "value string").write.text(folder)
    with pytest.raises(PySparkException, match="arrival folder"):
        text_files.parse_lines(text_files.read_lines(spark.read, folder)).collect()
