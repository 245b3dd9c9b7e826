"""Web archives (WARC 1.1) compressed record by record with a Zstandard dictionary.

Each archive starts with a skippable frame that holds a dictionary built from its own records, as the
`.warc.zst` format asks; every record is then a frame of its own, so a reader that knows where a record
starts needs nothing before it but the dictionary.  Pages with equal payloads are stored once.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.arrays import slices
from featureworks.llm.tables import staged

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"      # followed by the page's id
DICTIONARY_BYTES = 1 << 15
SAMPLE_BYTES = 1 << 20         # records that a dictionary is built from
_UNSAFE = re.compile(r"[\x00-\x20\x7f-\x9f]")


def _store(folder: str):
    """The file system and path of a folder; any kind that pyarrow knows."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/*", "/", folder))


def _name(page_id) -> str:
    """The record id of a page; a page without an id gets one that names nothing else."""
    return f"urn:uuid:{uuid.uuid4()}" if page_id is None else RECORD_ID + quote(str(page_id))


def _page(record_id: str | None) -> str | None:
    """The page id in a bracketed record id, or None."""
    known = record_id and record_id.startswith("<" + RECORD_ID)
    return unquote(record_id[1 + len(RECORD_ID):-1]) if known else None


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record(kind: str, record_id: str, date: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date), *fields,
             ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in lines)
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"))


def page_record(page_id, url: str | None, payload: bytes | None, size: int, digest: bytes, original, date: str) -> bytes:
    """The record of one page; with an `original`, a revisit of that page, which has no payload."""
    record_id = _name(page_id)
    # A page without an address is its own target.
    target = _UNSAFE.sub(lambda m: quote(m[0]), url) if url else record_id
    fields = [("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{_base32(digest)}"),
              ("Content-Type", "application/http; msgtype=response")]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    if original is None:
        return _record("response", record_id, date, fields, block + payload)
    fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{_name(original)}>")]
    return _record("revisit", record_id, date, fields, block)


class ArchiveWriter:
    """Writes records to a stream; the first ones are held back until the dictionary is built from them."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.level = stream, level
        self.waiting, self.held, self.compressor = [], 0, None
        self.records = self.size = 0

    def add(self, record: bytes) -> None:
        self.records += 1
        if self.compressor:
            self._put(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.held += len(record)
        if self.held >= SAMPLE_BYTES:
            self._start()

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def _start(self) -> None:
        import zstandard

        dictionary = None
        try:
            # Only the start of a long record is learned from, so that one page doesn't fill the dictionary.
            dictionary = zstandard.train_dictionary(
                min(DICTIONARY_BYTES, self.held // 8), [r[:1 << 14] for r in self.waiting], k=256, d=8, level=self.level)
        except (zstandard.ZstdError, ValueError):
            pass  # too few or too short records to learn from: the archive goes without a dictionary
        if dictionary:
            frame = zstandard.ZstdCompressor(level=19).compress(dictionary.as_bytes())
            self._put(struct.pack("<II", DICTIONARY_FRAME, len(frame)) + frame)
            dictionary.precompute_compress(level=self.level)
        self.compressor = zstandard.ZstdCompressor(level=self.level, dict_data=dictionary, write_checksum=True)
        for record in self.waiting:
            self._put(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self._start()
        self.stream.close()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, block) of every record of an archive.

    Damaged records fail; an archive cut off inside a frame can end without its last records.
    """
    import zstandard

    head = stream.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        data = stream.read(struct.unpack("<II", head)[1])
        if data[:4] == zstandard.FRAME_HEADER:
            data = zstandard.ZstdDecompressor().decompress(data)
        dictionary = zstandard.ZstdCompressionDict(data)
    else:
        stream.seek(0)
    text = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        stream, read_across_frames=True), 1 << 18)
    while version := text.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        fields = {}
        while (line := text.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = text.read(size)
        if len(block) < size or text.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def _write(folder: str, date: str, most: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        writer = path = None

        def finished() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [writer.records], "bytes": [writer.size]})

        for batch in slices(batches, 1 << 22, "payload"):
            for page in zip(*(batch.column(c).to_pylist()
                              for c in ("page_id", "url", "payload", "size", "digest", "original"))):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    # A repeated task writes new files; only those in the committed list count.
                    path = f"{root}/{uuid.uuid4().hex}.warc.zst"
                    writer = ArchiveWriter(store.open_output_stream(path, compression=None))
                    writer.add(_record("warcinfo", f"urn:uuid:{uuid.uuid4()}", date, [
                        ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))
                writer.add(page_record(*page, date))
                if writer.size >= most:
                    yield finished()
                    writer = None
        if writer is not None:
            yield finished()

    return write


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = 1 << 30,
                   date: datetime.datetime | None = None) -> DataFrame:
    """Archive every page under `folder` and return the list of archives: path, records and bytes.

    pages needs page_id, url and html; other columns are ignored.  The payload is the html in UTF-8 (null:
    empty).  Of pages with equal payloads of at least `least_bytes` bytes, the one with the largest page_id is
    stored as a response and the others as revisits of it.  Rows that repeat that page_id and payload are
    responses too, and so are pages without an id where no equal page has one.  A page without a url has its
    own record id as target.  `date` (default: now, UTC) is the date of all records.

    Tasks write their archives where every executor can read them; `folder` is a path or URI of a file system
    that pyarrow can open.  The returned list is a stored table: it names the archives of finished tasks only,
    so files left behind by a lost executor are never read.  An archive is closed once it holds
    `archive_bytes`.
    """
    date = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = (pages.select("page_id", F.col("url").cast("string").alias("url"),
                          F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b"")).alias("payload"))
             .withColumn("size", F.octet_length("payload").cast("long"))
             .withColumn("digest", F.unhex(F.sha1("payload"))))
    # Stored first, so that Spark knows its size: pages are only shuffled where this table is large.
    repeated = staged(pages.where(F.col("size") >= least_bytes).groupBy("digest")
                      .agg(F.max("page_id").alias("largest"), F.count("*").alias("pages"))
                      .where("pages > 1").select("digest", "largest"), "repeated-payloads")
    repeats = (F.col("size") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("largest"))
    rows = (pages.join(repeated, "digest", "left")
            .withColumn("original", F.when(repeats, F.col("largest")))
            .select("page_id", "url", F.when(F.col("original").isNull(), F.col("payload")).alias("payload"),
                    "size", "digest", "original"))
    return staged(rows.mapInArrow(_write(folder, date, archive_bytes), "path string, records long, bytes long"),
                  "archive-list")


def _read(folder: str, payloads: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "intact", "payload"]
            types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays(columns, names)

        for path, records in (a for b in batches for a in zip(*(c.to_pylist() for c in b.columns))):
            with store.open_input_file(path) as stream:
                for fields, block in read_records(stream):
                    records -= 1
                    if fields["warc-type"] == "warcinfo":
                        continue
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"(?i)^content-length: *(\d+)", head, re.M)[1])
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    stored = fields["warc-type"] == "response"
                    rows.append((
                        _page(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"],
                        _page(fields.get("warc-refers-to")), size, digest,
                        len(payload) == size and _base32(hashlib.sha1(payload).digest()) == digest if stored else None,
                        payload if payloads and stored else None))
                    held += 200 + (len(payload) if payloads else 0)
                    if held > 1 << 22:
                        yield batch()
                        rows, held = [], 0
            if records:
                raise ValueError(f"{path} lacks {records} of the records written to it")
        if rows:
            yield batch()

    return read


def read_archives(archives: DataFrame, folder: str, id_type: str = "long", payloads: bool = True) -> DataFrame:
    """Every page record of the archives that write_archives listed.

    Returns page_id, url, record_type (response or revisit), refers_to (the page that a revisit repeats),
    payload_bytes and payload_digest (base32 SHA-1) of the full payload, intact (whether a stored payload has
    that size and digest; null for revisits) and payload (null for revisits, and everywhere without `payloads`).
    """
    of = lambda c: F.col(c).cast(id_type).alias(c)
    return (archives.select("path", "records").mapInArrow(_read(folder, payloads), "page_id string, url string, record_type string, "
            "refers_to string, payload_bytes long, payload_digest string, intact boolean, payload binary")
            .select(of("page_id"), "url", "record_type", of("refers_to"), "payload_bytes", "payload_digest", "intact", "payload"))
