import hashlib
import io

import pyarrow as pa
import pytest
import zstandard
from pyarrow import fs

from tidewater.llm import warc


def test_records_come_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    big, copy = "<p>é</p>" * 200, "same page " * 100
    # Invented pages: copies above and below the limit, nulls, and blank lines inside a payload.
    htmls = [big, copy, "small", copy, "small", None, "", "a\r\n\r\nWARC/1.1\r\n\r\nb", copy, "x" * 999, "x" * 999, "y" * 200_000]
    pages = spark.createDataFrame([(i, f"http://h/{i} \n" if i else None, h, "clash", 1) for i, h in enumerate(htmls)],
                                  "page_id long, url string, html string, path string, offset int").repartition(3)
    index = warc.write_archives(pages)
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert len(got) == len(htmls)
    for i, html in enumerate(htmls):
        payload, row = (html or "").encode(), got[i]
        last = max(j for j, h in enumerate(htmls) if h == html)
        revisit = len(payload) >= 1000 and last != i
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", last) if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)
    place = index.first()
    store, _ = fs.FileSystem.from_uri(place.folder)
    with store.open_input_file(place.path) as file:
        assert zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(file.read()), read_across_frames=True).read().startswith(b"WARC/1.1\r\n")


def test_damage_and_empty_tables(spark):
    with pytest.raises(ValueError, match="seek table"):
        warc.read_seek_table(pa.BufferReader(b"0" * 40))
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(empty)).count() == 0
