"""Secret scanning: patterns for known forms, and decoding to confirm structured ones.

Assignments, access key ids and long hexadecimal strings are found by pattern.
Other credentials look like any other base64 or hexadecimal text, so a candidate
is decoded and must have the inner structure of a key or token before it is reported:

* ``der_key``: nested ASN.1 lengths that add up exactly, in the shape of a private key;
* ``ssh_key``: the header and the length-prefixed fields of an OpenSSH private key;
* ``signed_token``: three parts, the first a JSON object that names a signing
  algorithm, the second a JSON object.
"""

from __future__ import annotations

import hashlib
import json
import re
from base64 import b64decode
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tributary.llm.texts import map_texts, read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")

#: Where a key in base64 may start: an ASN.1 sequence, or the name of the OpenSSH format.
KEY_START = re.compile(r"M[A-I][A-Za-z0-9+/_-]{10}|b3BlbnNzaC1rZXktdjEA")
#: Base64 text up to the end of its line. Lines may be indented, or their ends escaped, as in YAML and JSON files.
BASE64_LINE = re.compile(r"([A-Za-z0-9+/_-]+)(={0,2})(?:(?:\\r)?\\n|\r?\n[\x20\t]*)?")
#: Hexadecimal text that starts as a sequence does.
HEX_BYTES = re.compile(r"(?<![0-9a-fA-F])30(?:[0-9a-fA-F]{2}){31,}")
TOKEN = re.compile(r"(?<![\w.-])([A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)(?![\w-])")
SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06


def _decoded(text: str) -> bytes:
    """Bytes of base64 text in either alphabet, without line ends or padding; empty if it is none."""
    bare = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return b64decode(bare + "=" * (-len(bare) % 4), validate=True)
    except ValueError:
        return b""


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each ASN.1 field, if their lengths fill the data exactly."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 0 < size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size], "big"), at + size
        if at + length > len(data):
            return None
        fields.append((tag, data[at : at + length]))
        at += length
    return fields


def is_der_key(data: bytes) -> bool:
    """A private key: RSA numbers, an elliptic-curve scalar, or either in a PKCS #8 or encrypted wrapper."""
    outer = _fields(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1 or not (inner := _fields(outer[0][1])):
        return False
    tags = [tag for tag, _ in inner]
    if tags[0] == INTEGER and len(inner[0][1]) == 1 and inner[0][1][0] <= 1:
        if len(tags) >= 6 and set(tags) == {INTEGER}:
            return True
        if tags[1:3] == [SEQUENCE, OCTETS]:
            algorithm = _fields(inner[1][1])
            return bool(algorithm) and algorithm[0][0] == OBJECT_ID
        return tags[1:2] == [OCTETS] and len(inner[1][1]) >= 16
    if tags == [SEQUENCE, OCTETS] and len(inner[1][1]) >= 32:
        algorithm = _fields(inner[0][1])
        return bool(algorithm) and [tag for tag, _ in algorithm] == [OBJECT_ID, SEQUENCE]
    return False


def sequence_length(data: bytes) -> int:
    """Bytes of the ASN.1 sequence that the data starts with, if it could be a key; 0 if not."""
    size = data[1] & 0x7F if data[1] >= 0x80 else 0
    if data[0] != SEQUENCE or size > 4 or data[2 + size] not in (INTEGER, SEQUENCE):
        return 0
    return 2 + size + (int.from_bytes(data[2 : 2 + size], "big") if size else data[1])


def ssh_key_length(data: bytes) -> int:
    """Bytes of the OpenSSH private key that the data starts with: cipher, key derivation and
    options, the number of keys, then that many and the secret; 0 if it ends before.
    """
    at = len(magic := b"openssh-key-v1\0")
    if not data.startswith(magic):
        return 0
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    keys, at = int.from_bytes(data[at : at + 4], "big"), at + 4
    for _ in range(min(keys, len(data)) + 1):
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at if at <= len(data) else 0


def is_signed_token(header: str, payload: str) -> bool:
    try:
        head, body = json.loads(_decoded(header)), json.loads(_decoded(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def _base64_from(text: str, start: int, most: int) -> Iterator[tuple[str, int, str]]:
    """Lines of base64 text from a place on, with where each starts and the padding behind it, until there are enough characters."""
    while most > 0 and (line := BASE64_LINE.match(text, start)):
        yield line[1], start, line[2]
        most -= len(line[1])
        start = line.end() if line.end() > line.end(2) and not line[2] else len(text)


def _key_at(text: str, start: int) -> tuple[int, str] | None:
    """End and kind of the private key in base64 at a place; its own lengths say where it ends."""
    if text[start] == "M":
        kind, length = "der_key", sequence_length(_decoded(text[start : start + 12]))
    else:
        whole = "".join(line for line, _, _ in _base64_from(text, start, len(text)))
        kind, length = "ssh_key", ssh_key_length(_decoded(whole[: len(whole) // 4 * 4 + (len(whole) % 4 > 1) * 4]))
    missing = wanted = -(-length * 4 // 3)
    found = []
    for line, at, padding in _base64_from(text, start, wanted):
        found.append(line[:missing])
        missing -= len(found[-1])
        if not missing:
            end = at + len(found[-1])
            data = _decoded("".join(found))
            if kind == "ssh_key" or is_der_key(data):
                return end + (len(padding) if len(found[-1]) == len(line) else 0), kind
    return None


def _confirmed(text: str) -> Iterator[tuple[int, int, str]]:
    at = 0
    while match := KEY_START.search(text, at):
        at = match.start() + 1
        if key := _key_at(text, match.start()):
            at = key[0]
            yield match.start(), *key
    for match in HEX_BYTES.finditer(text):
        if is_der_key(bytes.fromhex(match[0])):
            yield match.start(), match.end(), "der_key"
    if "." in text and "ey" in text:  # a JSON object in base64 starts with "ey"
        for match in TOKEN.finditer(text):
            if match[1].startswith("ey") and is_signed_token(match[1], match[2]):
                yield match.start(), match.end(), "signed_token"


def find(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in code points, by start and then by the order of ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    found += _confirmed(text)
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def scan(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, the number of secrets of each pattern, and all spans as "kind:start:end".

    ``base_sha256`` is the digest of the spans found by pattern alone.  A missing
    text counts as empty and holds none.  Spans of different kinds may overlap.
    """

    def prepare() -> Callable[[str], tuple]:
        def of_text(text: str) -> tuple:
            spans = find(text)
            listed = [f"{kind}:{start}:{end}" for start, end, kind in spans]
            base = [entry for entry, (_, _, kind) in zip(listed, spans) if kind in KINDS[:3]]
            counts = [sum(kind == wanted for _, _, kind in spans) for wanted in KINDS[:3]]
            return *counts, hashlib.sha256(",".join(base).encode()).hexdigest(), ",".join(listed)

        return of_text

    outputs = [(f"n_{kind}", pa.int64()) for kind in KINDS[:3]] + [("base_sha256", pa.string()), ("spans", pa.string())]
    return map_texts(documents, prepare, outputs, keep)


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return scan(read_table(spark, folder, "documents"))
