"""Working tables of the corpus operators."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from tableharvest.llm.storage import SETTINGS, stored


def test_a_task_holds_a_few_megabytes_of_a_working_table_and_settings_return(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    rows = stored(spark.range(0, 3_000_000, 1, 1).selectExpr("xxhash64(id) AS x"))
    assert {name: spark.conf.get(name, None) for name in SETTINGS} == before
    files = [pq.ParquetFile(urlparse(f).path) for f in rows.inputFiles()]
    groups = [f.metadata.row_group(i) for f in files for i in range(f.metadata.num_row_groups)]
    assert sum(g.num_rows for g in groups) == rows.count() == 3_000_000
    assert max(g.total_byte_size for g in groups) < 12 << 20
