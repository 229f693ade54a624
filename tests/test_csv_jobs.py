"""Jobs over exported CSV files: the folder they choose, lines read in splits, and the tables they publish."""

from __future__ import annotations

import pytest
from viewtally.sources import sinks

# Made-up log files: an odd header, a quoted field, a carriage return, a blank line, an unclosed quote, a bad duration.
FILES = {
    "view_log_2026-01-05_0000.csv": 'U9,S9,99,TV,2026-01-05\nU1,S1,10,TV,2026-01-05\r\n\n"U2","S1",20,Mobile,2026-01-05\nU1,S2,"30,TV,2026-01-06\n',
    "view_log_2026-01-06_0000.csv": "user_id,show_id,duration_minutes,device_type,view_date\nU1,S1,25,TV,2026-01-06\nU3,S1,abc,TV,2026-01-06",
    "notes.txt": "U1,S1,1000,TV,2026-01-05\nU1,S1,1000,TV,2026-01-05\n",
}


def write_files(folder, files):
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())


def test_published_table_takes_new_columns(spark, tmp_path):
    """A table of the same name with other columns does not lend them to the new one."""
    sinks.publish_tables({"columns_change": spark.createDataFrame([("a", 1)], "name STRING, n INT")}, str(tmp_path / "first"))
    sinks.publish_tables({"columns_change": spark.createDataFrame([(2.5,)], "share DOUBLE")}, str(tmp_path / "second"))
    assert [r.asDict() for r in spark.table("columns_change").collect()] == [{"share": 2.5}]
