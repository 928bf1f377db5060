"""Id-stride options of the JDBC extract (no database is started in tests)."""

from article_mart.sources.jdbc import id_bounds


def test_bounds_cover_the_whole_range():
    assert id_bounds(1, 100, 8) == {"partitionColumn": "id", "lowerBound": "1", "upperBound": "101", "numPartitions": "8"}


def test_small_ranges_use_fewer_partitions():
    assert id_bounds(5, 7, 64)["numPartitions"] == "3"


def test_empty_table_reads_in_one_partition():
    assert id_bounds(None, None, 64) == {}
