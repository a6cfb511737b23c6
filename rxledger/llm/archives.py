"""Web archives: WARC records in ZIP packages, written and read by Spark tasks.

A package holds its records under ``archive/``, stored as they are, and under
``indexes/`` a line with the place of each. So records are read without unpacking
anything: a first pass reads the end of each package, where its directory is, and its
index; then the places of records are dealt over all tasks, which read just those bytes.

Packages lie where every executor can reach them: a shared folder, or any place that
Arrow's file systems open (``s3://``, ``gs://``, ``hdfs://``).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm.frames import saved, small_side

ID_PREFIX = "urn:page:"
REVISIT_BYTES = 1000  # payloads shorter than this are written again every time
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
TASK_BYTES = 32 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

STORED = 0
RECORD = "path string, record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary, problem string"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path there."""
    path = re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


# ---------------------------------------------------------------- writing


def record_bytes(page: dict, date: str) -> bytes:
    """The WARC record of a page; one that refers to another has no payload."""
    payload, refers = page["payload"], page["refers_to"]
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if refers is not None else answer + payload
    named = {
        "WARC-Type": "response" if refers is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{quote(page['id'] or '', safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), page["url"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Refers-To": refers and f"<{ID_PREFIX}{quote(refers, safe='')}>",
        "WARC-Profile": refers and SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in named.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class WritePackages:
    """Writes a task's pages to packages of its own and returns their paths. A task
    that is run again writes new ones; those of the lost run are not referred to."""

    folder: str
    date: str

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in _rows(batch))
        page = next(pages, None)
        while page is not None:
            path = f"{self.folder}/{uuid.uuid4().hex}.zip"
            system, place = file_system(path)
            system.create_dir(place.rpartition("/")[0], recursive=True)
            index, at = [], 0
            with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open("archive/pages.warc.gz", "w", force_zip64=True) as member:
                    while page is not None and at < PACKAGE_BYTES:
                        record = gzip.compress(record_bytes(page, self.date), compresslevel=4, mtime=0)
                        member.write(record)
                        index.append(json.dumps({"url": page["url"], "filename": "pages.warc.gz", "offset": at, "length": len(record)}))
                        at += len(record)
                        page = next(pages, None)
                package.writestr("indexes/index.cdxj", "".join(f"- {re.sub('[^0-9]', '', self.date)} {line}\n" for line in index))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for row in range(batch.num_rows):
        yield {name: batch.column(name)[row].as_py() for name in batch.schema.names}


def write_packages(pages: DataFrame, page_id: str, url: str, html: str, folder: str) -> DataFrame:
    """Write a WARC record for each row of ``pages`` to packages in ``folder``, and
    return the packages: ``path`` and number of ``records``.

    Of the rows with equal pages of at least ``REVISIT_BYTES`` bytes, the one with the
    largest id holds the page and the others are revisits that refer to it; rows that
    share this id all hold it. A null page is empty; a null id is written as an empty
    one and is smaller than any other. An empty table gives no packages.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("key"), F.col(url).cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    long = rows.where(F.octet_length("payload") >= REVISIT_BYTES)
    shared = long.groupBy("digest").agg(F.max("key").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1 and holder is not null")
    joined = rows.join(small_side(shared.select("digest", "holder"), 100), "digest", "left")
    refers = F.when(~F.col("key").eqNullSafe(F.col("holder")), F.col("holder").cast("string"))
    written = joined.select(F.col("key").cast("string").alias("id"), "url", "payload", "digest", refers.alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return saved(written.mapInArrow(WritePackages(folder, date), "path string, records long"))


# ---------------------------------------------------------------- reading


@dataclass
class Member:
    """A file in a package: its bytes are those from ``start`` to ``end``, as they are
    if ``method`` is ``STORED``."""

    name: str
    method: int
    start: int
    end: int


class BrokenPackage(ValueError):
    """A file that isn't a whole ZIP package."""


def _wide(extra: bytes, values: list[int], limits: list[int]) -> list[int]:
    """``values``, those at their limit replaced by the 64-bit ones in ``extra``."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide, v) if v == limit else v for v, limit in zip(values, limits, strict=True)]
        at += 4 + size
    return values


def package_members(file: pa.NativeFile) -> list[Member]:
    """The files in a package, by its central directory at its end."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and (end + 22 > len(tail) or end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail)):
        end = tail.rfind(b"PK\5\6", 0, end)  # these bytes were part of a comment
    if end < 0:
        raise BrokenPackage("no directory at its end")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    directory_end = tail_at + end
    if (count == 0xFFFF or length == 0xFFFFFFFF or at == 0xFFFFFFFF) and tail_at + end >= 20:
        locator = file.read_at(20, tail_at + end - 20)
        if locator[:4] == b"PK\6\7":
            directory_end = struct.unpack_from("<Q", locator, 8)[0]
            wide = file.read_at(56, directory_end)
            if wide[:4] != b"PK\6\6":
                raise BrokenPackage("no 64-bit directory where it should be")
            count, length, at = struct.unpack_from("<QQQ", wide, 32)
    if at + length > directory_end:
        raise BrokenPackage("its directory is cut off")

    directory, members, place = file.read_at(length, at), [], 0
    for _ in range(count):
        if directory[place : place + 4] != b"PK\1\2":
            raise BrokenPackage("a damaged directory")
        flags, method = struct.unpack_from("<HH", directory, place + 8)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, place + 20)
        header = struct.unpack_from("<I", directory, place + 42)[0]
        name = directory[place + 46 : place + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[place + 46 + name_size : place + 46 + name_size + extra_size]
        full, packed, header = _wide(extra, [full, packed, header], [0xFFFFFFFF] * 3)
        members.append(Member(name, method, header, packed))
        place += 46 + name_size + extra_size + comment_size
    wanted = [m for m in members if m.name.startswith(("archive/", "indexes/")) and not m.name.endswith("/")]
    for member in wanted:
        # a member's own header says how far its bytes are from it
        own = file.read_at(30, member.start)
        if own[:4] != b"PK\3\4":
            raise BrokenPackage(f"no {member.name} where it should be")
        start = member.start + 30 + sum(struct.unpack_from("<HH", own, 26))
        member.start, member.end = start, start + member.end
    return wanted


def indexed_records(file: pa.NativeFile, members: list[Member]) -> dict[str, list[tuple[int, int]]]:
    """For each indexed file of records, the place and length of its records."""
    found: dict[str, list[tuple[int, int]]] = {}
    for member in members:
        if not re.search(r"\.cdxj?(\.gz)?$", member.name):
            continue
        data = file.read_at(member.end - member.start, member.start)
        if member.method != STORED:
            data = zlib.decompress(data, -15)
        if data[:2] == b"\x1f\x8b":
            data = gzip.decompress(data)
        for line in data.splitlines():
            if b"{" in line:
                entry = json.loads(line[line.index(b"{") :])
                found.setdefault(entry["filename"], []).append((int(entry["offset"]), int(entry["length"])))
    return found


def scanned_records(file: pa.NativeFile, member: Member) -> Iterator[tuple[int, int]]:
    """Place and length of the records of a file that has no index, found by reading
    it from the start, a part at a time."""
    at = member.start
    while at < member.end:
        part = file.read_at(min(1 << 16, member.end - at), at)
        end = at
        if part[:2] == b"\x1f\x8b":
            unpacker = zlib.decompressobj(31)
            while not unpacker.eof and end < member.end:
                part = file.read_at(min(1 << 20, member.end - end), end)
                end += len(part)
                while part and not unpacker.eof:
                    unpacker.decompress(part, 1 << 22)
                    part = unpacker.unconsumed_tail
            end -= len(unpacker.unused_data)
        else:
            head = part.find(b"\r\n\r\n")
            size = re.search(rb"(?im)^content-length:\s*(\d+)", part[: max(0, head)])
            if size is None:
                raise BrokenPackage(f"{member.name} holds something other than records")
            end = at + head + 4 + int(size[1]) + 4
        yield at - member.start, end - at
        at = end


@dataclass
class LocateRecords:
    """Ranges of bytes to read in each package, with the records that begin there."""

    def ranges(self, path: str) -> Iterator[dict]:
        system, place = file_system(path)
        with system.open_input_file(place) as file:
            members = package_members(file)
            index = indexed_records(file, members)
            for member in members:
                if not re.search(r"\.warc(\.gz)?$", member.name):
                    continue
                if member.method != STORED:
                    yield {"path": path, "problem": f"{member.name} is packed and can't be read in parts"}
                    continue
                records = index.get(member.name.removeprefix("archive/")) or scanned_records(file, member)
                begin, sizes, at = 0, [], None
                for offset, length in sorted(records) if isinstance(records, list) else records:
                    if sizes and (offset != at or at + length - begin > RANGE_BYTES):
                        yield {"path": path, "start": member.start + begin, "sizes": sizes}
                        sizes = []
                    begin = begin if sizes else offset
                    sizes.append(length)
                    at = offset + length
                if sizes:
                    yield {"path": path, "start": member.start + begin, "sizes": sizes}

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("sizes", pa.list_(pa.int64())), ("problem", pa.string())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                found = []
                try:
                    found.extend(self.ranges(path))
                except (BrokenPackage, struct.error, zlib.error, json.JSONDecodeError) as e:
                    found.append({"path": path, "problem": f"{type(e).__name__}: {e}"})
                yield pa.RecordBatch.from_pylist(found, schema)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _digest(written: str | None) -> str | None:
    """A digest as bare hexadecimal, whether written so or in base 32."""
    kind, _, value = (written or "").rpartition(":")
    if kind.lower() not in ("", "sha1") or not value:
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def parse_record(data: bytes, payloads: bool) -> dict:
    """The columns of a record, given its bytes."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    head, _, rest = data.partition(b"\r\n\r\n")
    named = _fields(head)
    payload, length = rest[: int(named["content-length"])], None
    if named.get("content-type", "").startswith("application/http"):
        answer, _, payload = payload.partition(b"\r\n\r\n")
        length = _fields(answer).get("content-length")
    digest, problem = _digest(named.get("warc-payload-digest")), None
    if named["warc-type"] == "revisit":
        size, payload = length and int(length), None
    else:
        size, own = len(payload), hashlib.sha1(payload).hexdigest()
        problem = "the payload doesn't match its digest" if digest not in (None, own) else None
        digest = own
    return {
        "record_id": named.get("warc-record-id", "").strip("<>"),
        "url": named.get("warc-target-uri"),
        "record_type": named["warc-type"],
        "refers_to": named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if payloads else None,
        "problem": problem,
    }


@dataclass
class ReadRecords:
    payloads: bool
    schema: pa.Schema = field(default_factory=lambda: pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORD.split(", "))]))

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _rows(batch):
                if part["problem"]:
                    yield pa.RecordBatch.from_pylist([{"path": part["path"], "problem": part["problem"]}], self.schema)
                    continue
                system, place = file_system(part["path"])
                with system.open_input_file(place) as file:
                    data = file.read_at(sum(part["sizes"]), part["start"])
                found, at = [], 0
                for size in part["sizes"]:
                    try:
                        record = parse_record(data[at : at + size], self.payloads)
                    except (KeyError, ValueError, EOFError, zlib.error, OSError) as e:
                        record = {"problem": f"a damaged record at byte {part['start'] + at}: {type(e).__name__}"}
                    found.append({"path": part["path"], **record})
                    at += size
                yield pa.RecordBatch.from_pylist(found, self.schema)


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the packages whose ``path`` is given: ``record_id``,
    ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (SHA-1,
    hexadecimal), ``payload`` (null unless ``payloads``), and ``problem``.

    A revisit has no payload; its length and digest are those of the page it refers
    to. A package or record that can't be read gives a row that says why in
    ``problem``. Records that no index lists are found if their whole file is unlisted.
    """
    packages = saved(packages.select("path"))
    tasks = max(packages.count(), 1)
    ranges = saved(packages.repartition(tasks, "path").mapInArrow(LocateRecords(), "path string, start long, sizes array<long>, problem string"))
    total = ranges.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    tasks = max(total // TASK_BYTES, packages.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(tasks, "path", "start").mapInArrow(ReadRecords(payloads), RECORD)


def page_key(record_id: str) -> Column:
    """The page id, as text, of a record written by :func:`write_packages`."""
    return F.url_decode(F.substring_index(record_id, ID_PREFIX, -1))
