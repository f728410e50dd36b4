"""Writers and reference readers for PBF blocks and change files, implemented independently of the library."""

import gzip
import zlib
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate, pairwise
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import quoteattr


def _encode_varint(value):
    value &= 2**64 - 1
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number, value):
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    data = value if isinstance(value, bytes) else b"".join(map(_encode_varint, value))
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data


def _encode_zigzag(value):
    return 2 * value if value >= 0 else -2 * value - 1


def _encode_deltas(values):
    return [_encode_zigzag(b - a) for a, b in pairwise([0, *values])]


def frame_blob(blob_type, blob):
    header = _encode_field(1, blob_type.encode()) + _encode_field(3, len(blob))
    return len(header).to_bytes(4) + header + blob


def encode_header_block(
    epoch_seconds=None, seq=None, required_feature=b"OsmSchema-V0.6"
):
    fields = [
        _encode_field(number, value)
        for number, value in ((4, required_feature), (32, epoch_seconds), (33, seq))
        if value is not None
    ]
    return frame_blob("OSMHeader", _encode_field(1, b"".join(fields)))


def encode_data_block(
    nodes=(), ways=(), dense=True, compress=True, granularity=100, offset=0, cut_off=0
):
    """Encode node and way rows as one PBF block. ``cut_off`` truncates the zlib data by that many bytes."""
    string_table = {None: 0}

    def intern_strings(values):
        return [string_table.setdefault(value, len(string_table)) for value in values]

    def quantize(coord_e7):
        return round((coord_e7 * 100 - offset) / granularity)

    def encode_common_fields(row):
        tags = row.get("tags", {})
        version = row["version"]
        info = b"" if version is None else _encode_field(4, _encode_field(1, version))
        return (
            _encode_field(2, intern_strings(tags))
            + _encode_field(3, intern_strings(tags.values()))
            + info
        )

    groups = []
    if nodes and dense:
        keys_vals = [
            [text for pair in row.get("tags", {}).items() for text in pair] + [None]
            for row in nodes
        ]
        versions = [row["version"] for row in nodes]
        body = _encode_field(
            1, _encode_deltas(row["node_id"] for row in nodes)
        ) + _encode_field(10, intern_strings(sum(keys_vals, [])))
        body += _encode_field(
            8, _encode_deltas(quantize(row["lat_e7"]) for row in nodes)
        )
        body += _encode_field(
            9, _encode_deltas(quantize(row["lon_e7"]) for row in nodes)
        )
        groups.append(
            _encode_field(
                2,
                body
                + (
                    b""
                    if None in versions
                    else _encode_field(5, _encode_field(1, versions))
                ),
            )
        )
    for row in [] if dense else nodes:
        coords = _encode_field(
            8, _encode_zigzag(quantize(row["lat_e7"]))
        ) + _encode_field(9, _encode_zigzag(quantize(row["lon_e7"])))
        groups.append(
            _encode_field(
                1,
                _encode_field(1, _encode_zigzag(row["node_id"]))
                + encode_common_fields(row)
                + coords,
            )
        )
    for row in ways:
        groups.append(
            _encode_field(
                3,
                _encode_field(1, row["osm_id"])
                + encode_common_fields(row)
                + _encode_field(8, _encode_deltas(row["refs"])),
            )
        )

    block = _encode_field(
        1, b"".join(_encode_field(1, (text or "").encode()) for text in string_table)
    )
    block += b"".join(_encode_field(2, group) for group in groups)
    block += (
        _encode_field(17, granularity)
        + _encode_field(19, offset)
        + _encode_field(20, offset)
    )
    compressed = zlib.compress(block)
    blob = (
        _encode_field(2, len(block))
        + _encode_field(3, compressed[: len(compressed) - cut_off])
        if compress
        else _encode_field(1, block)
    )
    return frame_blob("OSMData", blob)


def _read_varint(data, pos):
    value = shift = 0
    while True:
        value |= (data[pos] & 127) << shift
        pos, shift = pos + 1, shift + 7
        if data[pos - 1] < 128:
            return value, pos


def _decode_message(data):
    fields, pos = defaultdict(list), 0
    while pos < len(data):
        key, pos = _read_varint(data, pos)
        value, pos = _read_varint(data, pos)
        if key & 7 == 2:
            value, pos = data[pos : pos + value], pos + value
        fields[key >> 3].append(value)
    return fields


def _decode_packed(chunks):
    data, values, pos = b"".join(chunks), [], 0
    while pos < len(data):
        value, pos = _read_varint(data, pos)
        values.append(value)
    return values


def _decode_zigzag(value):
    return -(value + 1) // 2 if value % 2 else value // 2


def _decode_deltas(chunks):
    return list(accumulate(map(_decode_zigzag, _decode_packed(chunks))))


def _round_half_up(number):
    return int(number.quantize(1, ROUND_HALF_UP))


def _decode_block_fields(payload, blob_type):
    """Return a block's fields, or None if it is truncated or its type is not ``blob_type``."""
    header_size = int.from_bytes(payload[:4])
    blob = _decode_message(payload[4 + header_size :])
    try:
        block = _decode_message(blob[1][0] if blob[1] else zlib.decompress(blob[3][0]))
    except zlib.error:
        return None
    return (
        block
        if _decode_message(payload[4 : 4 + header_size])[1] == [blob_type]
        else None
    )


def read_replication_state(blocks):
    """Return the earliest replication timestamp and sequence number in the ``extract_blocks`` headers."""
    headers = [
        header
        for block in blocks
        if (header := _decode_block_fields(block["payload"], b"OSMHeader"))
    ]
    return [
        min((value for header in headers for value in header[field]), default=None)
        for field in (32, 33)
    ]


def read_block(payload):
    """Yield a block's elements as rows with ``kind`` and ``element_id``. A truncated block yields nothing."""
    if (block := _decode_block_fields(payload, b"OSMData")) is None:
        return
    string_table = [text.decode() for text in _decode_message(block[1][0])[1]]

    def to_e7(value, offset_field):
        offset = (sum(block[offset_field]) + 2**63) % 2**64 - 2**63
        return _round_half_up(Decimal(offset + (block[17] or [100])[0] * value) / 100)

    def make_row(kind, element_id, version, tag_indices, lon=None, lat=None, refs=None):
        coords = (
            {"lon_e7": None, "lat_e7": None}
            if kind == "way"
            else {"lon_e7": to_e7(lon, 20), "lat_e7": to_e7(lat, 19)}
        )
        tags = {string_table[key]: string_table[value] for key, value in tag_indices}
        return {
            "kind": kind,
            "element_id": element_id,
            "version": version,
            "refs": refs,
            "tags": tags,
            **coords,
        }

    def decode_common_fields(fields):
        return (_decode_message(b"".join(fields[4]))[1] or [None])[0], zip(
            _decode_packed(fields[2]), _decode_packed(fields[3])
        )

    for group in map(_decode_message, block[2]):
        for node in map(_decode_message, group[1]):
            yield make_row(
                "node",
                _decode_zigzag(node[1][0]),
                *decode_common_fields(node),
                _decode_zigzag(node[9][0]),
                _decode_zigzag(node[8][0]),
            )
        for dense in map(_decode_message, group[2]):
            versions = iter(_decode_packed(_decode_message(b"".join(dense[5]))[1]))
            keys_vals = iter(_decode_packed(dense[10]))
            for node_id, lon, lat in zip(
                _decode_deltas(dense[1]),
                _decode_deltas(dense[9]),
                _decode_deltas(dense[8]),
            ):
                tag_indices = []
                while key := next(keys_vals, 0):
                    tag_indices.append((key, next(keys_vals)))
                yield make_row(
                    "node", node_id, next(versions, None), tag_indices, lon, lat
                )
        for way in map(_decode_message, group[3]):
            yield make_row(
                "way",
                way[1][0],
                *decode_common_fields(way),
                refs=_decode_deltas(way[8]),
            )


def read_extracts(blocks):
    """Deduplicate the elements in an ``extract_blocks`` table, keeping the highest version of each."""
    latest = {}
    for block in sorted(
        blocks, key=lambda block: (block["file_name"], block["block_no"])
    ):
        for row in read_block(block["payload"]):
            existing = latest.setdefault((row["kind"], row["element_id"]), row)
            if row["version"] is not None and (
                existing["version"] is None or row["version"] > existing["version"]
            ):
                latest[row["kind"], row["element_id"]] = row
    return list(latest.values())


def encode_change_file(records):
    """Encode records as gzipped osmChange XML with one action block per record."""
    blocks = []
    for record in records:
        attributes = {
            "id": record["element_id"],
            "version": record["version"],
            "uid": record.get("editor_id"),
        }
        for axis in ("lon", "lat"):
            if record.get(f"{axis}_e7") is not None:
                attributes[axis] = f"{Decimal(record[f'{axis}_e7']) / 10**7:f}"
        if "edited_at" in record:
            attributes["timestamp"] = f"{record['edited_at']:%Y-%m-%dT%H:%M:%SZ}"
        attrs_xml = " ".join(
            f'{name}="{value}"'
            for name, value in attributes.items()
            if value is not None
        )
        body = "".join(f'<nd ref="{ref}"/>' for ref in record.get("refs") or [])
        body += "".join(
            f"<tag k={quoteattr(k)} v={quoteattr(v or '')}/>"
            for k, v in (record.get("tags") or {}).items()
        )
        blocks.append(
            f"<{record['action']}><{record['kind']} {attrs_xml}>{body}</{record['kind']}></{record['action']}>"
        )
    return gzip.compress(f"<osmChange>{''.join(blocks)}</osmChange>".encode())


def read_change_files(files):
    """Yield records from a ``change_files`` table in feed, file and document order, skipping unreadable files."""

    def parse_attribute(element, name, convert):
        try:
            return convert(element.getAttribute(name))
        except (ValueError, ArithmeticError):
            return None

    for (feed, seq), payload in sorted(
        {(file["feed"], file["seq"]): file["payload"] for file in files}.items()
    ):
        try:
            root = minidom.parseString(gzip.decompress(payload)).documentElement
        except (EOFError, ExpatError):
            continue
        for element in (
            element for block in root.childNodes for element in block.childNodes
        ):
            if (
                element.nodeName not in ("node", "way")
                or parse_attribute(element, "version", int) is None
            ):
                continue
            refs = [
                parse_attribute(nd, "ref", int)
                for nd in element.getElementsByTagName("nd")
            ]
            yield {
                "feed": feed,
                "seq": seq,
                "action": element.parentNode.nodeName,
                "kind": element.nodeName,
                "element_id": parse_attribute(element, "id", int),
                "version": parse_attribute(element, "version", int),
                "lon_e7": parse_attribute(
                    element, "lon", lambda text: _round_half_up(Decimal(text) * 10**7)
                ),
                "lat_e7": parse_attribute(
                    element, "lat", lambda text: _round_half_up(Decimal(text) * 10**7)
                ),
                "refs": refs if element.nodeName == "way" else None,
                "tags": {
                    tag.getAttribute("k"): tag.getAttribute("v")
                    for tag in element.getElementsByTagName("tag")
                },
                "editor_id": parse_attribute(element, "uid", int),
                "edited_at": parse_attribute(
                    element, "timestamp", datetime.fromisoformat
                ),
            }
