"""Parquet compression codec selection for table writes."""

import pyarrow.parquet as pq
import pytest

from starloom.sources.tables import TableFolder
from tests.support import list_data_files, create_isolated_session


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_codec_defaults_to_zstd_unless_set_in_session(spark, tmp_path, settings, codec):
    session = create_isolated_session(spark, settings)
    TableFolder(session, str(tmp_path)).replace("numbers", session.range(10))
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(tmp_path)
    } == {codec}
