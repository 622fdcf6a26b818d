"""Delivery by delivery, the tables are those of a full run."""

import os
from collections import Counter

import pytest

from seqframe.plans import deliveries
from seqframe.plans.preprocess import preprocessed
from seqframe.sources.sinks import complete_runs


def rows(df):
    return Counter(map(str, df.select(*deliveries.ENCODED).collect()))


@pytest.mark.parametrize("scale,min_count", [("sf0.01", 20), ("odd", 200)])
def test_deliveries_equal_a_full_run(spark, data_root, scale, min_count):
    data_dir = os.path.join(data_root, scale)
    encoded, _ = preprocessed(spark, data_dir, min_count)
    assert rows(deliveries.preprocess_new_uploads(spark, data_dir, min_count)) == rows(encoded)


def test_only_new_files_and_changed_lists_are_touched(spark, tmp_path):
    def deliver(name, lists):
        text = ["[" + ",".join(f'{{"appName": "{a}"}}' for a in apps) + "]" for apps in lists]
        table = spark.createDataFrame([(i, None, None, t) for i, t in enumerate(text)],
                                      deliveries.SCHEMAS["applist_main"]).toPandas()
        (tmp_path / "applist_main.parquet").mkdir(exist_ok=True)
        table.to_parquet(tmp_path / "applist_main.parquet" / f"{name}.parquet", coerce_timestamps="us")
        process()

    def process():
        deliveries.process_new_uploads(spark, {"applist_main": f"{tmp_path}/applist_main.parquet"}, f"{tmp_path}/store", 1)

    def ids():
        found, _ = deliveries.processed_uploads(spark, f"{tmp_path}/store")
        return sorted(r.app_name_encoded for r in found.collect())

    deliver("a", ["aab", "b"])
    assert ids() == [[5, 5, 6], [6]]
    deliver("b", ["c"])
    # Nothing in the first delivery has a new id, so it stays where it is.
    runs = complete_runs(spark, f"{tmp_path}/store")
    assert ids() == [[5, 5, 6], [6], [7]] and len(os.listdir(runs[1] + "/encoded")) == 1
    process()
    assert complete_runs(spark, f"{tmp_path}/store") == runs
    deliver("c", ["ccc"])
    assert ids() == [[5], [5, 5, 5], [6, 6, 7], [7]]
    # A stopped run leaves an incomplete folder, which the next one ignores.
    os.remove(complete_runs(spark, f"{tmp_path}/store")[-1] + "/_COMPLETE")
    assert ids() == [[5, 5, 6], [6], [7]]
    process()
    assert ids() == [[5], [5, 5, 5], [6, 6, 7], [7]]
