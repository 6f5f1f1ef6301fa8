"""Read and write Zstandard-compressed web archives (``.warc.zst``).

An archive starts with a skippable frame that holds a compression dictionary,
itself compressed or not; each record after it is one frame that needs the
dictionary.  The reader takes one record at a time, so memory follows the
largest record, not the archive, and checks every header and length.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm.common import cut_lineage, small

#: First four bytes of the frame that holds the dictionary, and of a plain frame.
DICTIONARY_FRAME = 0x184D2A5D.to_bytes(4, "little")
PLAIN_FRAME = 0xFD2FB528.to_bytes(4, "little")
#: Bytes read or written at a time.
BLOCK = 1 << 18
VERSION = re.compile(rb"WARC/1\.[01]")

RECORDS = """file string, number long, record_type string, record_id string, uri string, refers_to string,
    payload_digest string, payload_bytes long, payload binary, problem string"""
PAGES_WRITTEN = "file string, records long, bytes long"


def _open_folder(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The store and the path in it, for a URI or a local path."""
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def train_dictionary(pages: DataFrame, payload_col: str, size: int = 65_536, sample: int = 1_000,
                     longest: int = 65_536) -> bytes:
    """A compression dictionary of ``size`` bytes from at most ``sample``
    payloads of up to ``longest`` bytes; empty where these are too few."""
    fit = (pages.select(F.col(payload_col).cast("binary").alias("b"))
           .where(F.octet_length("b").between(64, longest)).withColumn("h", F.xxhash64("b")))
    # Choose by hash first, so that only the chosen payloads travel.
    chosen = fit.select("h").distinct().orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    rows = [bytes(r.b) for r in fit.where(F.col("h") <= chosen).groupBy("h").agg(F.min("b").alias("b"))
            .orderBy("h").collect()] if chosen is not None else []
    if len(rows) < 100 or sum(map(len, rows)) < 10 * size:
        return b""
    return zstandard.train_dictionary(size, rows).as_bytes()


def _record(kind: str, record_id: str, uri: str, refers_to: str | None, digest: str, payload: bytes) -> bytes:
    """A WARC record; a revisit tells its payload's length and has none of it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{refers_to}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_col: str, uri_col: str, payload_col: str,
                   files: int, dictionary: bytes = b"", least: int = 100) -> DataFrame:
    """Write every row of ``pages`` as a record under the folder ``path``.

    Of equal payloads of at least ``least`` bytes only that with the smallest
    id is stored; the others become revisits that refer to it.  Record ids are
    ``urn:page:<id>``.  Null payloads are empty, null URIs too; ids are unique.
    Returns one row for each file written.  A task that runs again writes the
    same records under the same name, which appears once it is whole.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("_order"),
                        F.coalesce(F.col(uri_col), F.lit("")).alias("uri"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Copies are found from digests and ids; payloads move once, to their file.
    digests = cut_lineage(rows.where(F.octet_length("payload") >= least).select("digest", "id", "_order"))
    firsts = (digests.groupBy("digest").agg(F.min("_order").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    copies = (digests.join(small(firsts), "digest").where("first <> _order")
              .select("id", F.col("first").cast("string").alias("first")))
    rows = (rows.select("id", "uri", "payload", "digest").repartition(files, "id")
            .join(copies.repartition(files, "id"), "id", "left"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open_folder(path)
        store.create_dir(folder, recursive=True)
        part = TaskContext.get().partitionId()
        name = posixpath.join(folder, f"part-{part:05d}.warc.zst")
        draft = posixpath.join(folder, f".{uuid.uuid4().hex}")
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        count = size = 0
        with store.open_output_stream(draft, compression=None) as out:
            if dictionary:
                out.write(DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary)
            for batch in batches:
                for i in range(batch.num_rows):
                    key, uri, payload, digest, first = (c[i].as_py() for c in batch.columns)
                    record = _record("response" if first is None else "revisit", f"urn:page:{key}", uri,
                                     None if first is None else f"urn:page:{first}", digest, payload)
                    frame = pack.compress(record)
                    out.write(frame)
                    count, size = count + 1, size + len(frame)
        store.move(draft, name)
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [count], "bytes": [size]})
    return rows.mapInArrow(write, PAGES_WRITTEN)


def _frames(stream) -> Iterator[tuple[bytes | None, str | None]]:
    """The decompressed frames of an archive, or what is wrong with one; after
    a damaged frame nothing more can be found."""
    held = stream.read(8)
    known = None
    if held[:4] == DICTIONARY_FRAME:
        size = int.from_bytes(held[4:8], "little")
        data = stream.read(size)
        if len(data) < size:
            yield None, "the dictionary is cut off"
            return
        held = b""
        try:
            if data[:4] == PLAIN_FRAME:
                data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
            known = zstandard.ZstdCompressionDict(data)
        except zstandard.ZstdError:
            yield None, "the dictionary is damaged"
            return
    reader = zstandard.ZstdDecompressor(dict_data=known)
    while held := held or stream.read(BLOCK):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not held and not (held := stream.read(BLOCK)):
                yield None, "the last frame is cut off"
                return
            try:
                parts.append(frame.decompress(held))
            except zstandard.ZstdError:
                yield None, "a frame is damaged"
                return
            held = b""
        held = frame.unused_data
        yield b"".join(parts), None


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines)
    return {name.strip().decode("utf-8", "replace").lower(): value.strip().decode("utf-8", "replace")
            for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of RECORDS (but for file and number) of one WARC record, with
    ``problem`` telling the first rule that it breaks."""
    def row(problem=None, head=None, digest=None, size=None, payload=None):
        head = head or {}
        return {"record_type": head.get("warc-type"), "record_id": head.get("warc-record-id", "").strip("<>") or None,
                "uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
                "payload_digest": digest, "payload_bytes": size, "payload": payload, "problem": problem}
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not VERSION.fullmatch(version):
        return row("no WARC header")
    head = _headers(lines)
    if missing := [n for n in ("warc-type", "warc-record-id", "content-length") if not head.get(n)]:
        return row(f"no {missing[0]}", head)
    if not re.fullmatch(r"[0-9]{1,18}", head["content-length"]):
        return row("content-length is no number", head)
    if len(rest) != int(head["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return row("the block's length is not the content-length", head)
    block, told = rest[:-4], head.get("warc-payload-digest", "").removeprefix("sha256:") or None
    size = None
    if head.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        length = _headers(http.split(b"\r\n")[1:]).get("content-length", "")
        size = int(length) if re.fullmatch(r"[0-9]{1,18}", length) else None
    if head["warc-type"] == "revisit":
        return row(None, head, told, size)
    if size is not None and size != len(block):
        return row("the payload's length is not the one told", head)
    digest = hashlib.sha256(block).hexdigest()
    if told and re.fullmatch("[0-9a-f]{64}", told) and told != digest:
        return row("the payload's digest is not the one told", head)
    return row(None, head, digest, len(block), block)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ``*.warc.zst`` files in the folder ``path``.

    A file is read by one task, record by record.  A revisit has the digest and
    length of the payload that it refers to, and no payload.  A record that
    breaks a rule, or a damaged frame, has ``problem`` set; the rest still
    reads.
    """
    names = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path).select("path"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, inside = _open_folder(name)
                rows, size = [], 0
                with store.open_input_stream(inside, compression=None) as stream:
                    for number, (record, problem) in enumerate(_frames(stream)):
                        row = parse_record(record) if problem is None else {"problem": problem}
                        rows.append({"file": name, "number": number} | row)
                        size += len(record or b"")
                        if size >= 16 * BLOCK:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)
    return names.mapInArrow(read, RECORDS)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"number": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    names = re.findall(r"(\w+) (?:string|long|binary)", RECORDS)
    return pa.RecordBatch.from_arrays(
        [pa.array([r.get(n) for r in rows], kinds.get(n, pa.string())) for n in names], names)
