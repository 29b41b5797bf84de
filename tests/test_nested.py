import json
import random
import re

import pytest

from tests.logbuilder import Logs, addr, topic, word
from tickledger import jobs
from tickledger.operators import nested
from tickledger.sources import tables


class Broken(Exception):
    pass


def split_array(name):
    m = re.fullmatch(r"(.+)\[(\d*)\]", name)
    return (m[1], int(m[2]) if m[2] else None) if m else (None, None)


def is_dynamic(d):
    element, n = split_array(d["type"])
    if element:
        return n is None or is_dynamic({**d, "type": element})
    return d["type"] in ("string", "bytes") or d["type"] == "tuple" and any(map(is_dynamic, d["components"]))


def head_size(d):
    if is_dynamic(d):
        return 32
    element, n = split_array(d["type"])
    if element:
        return n * head_size({**d, "type": element})
    return sum(map(head_size, d["components"])) if d["type"] == "tuple" else 32


def scalar(name, w):
    """Text of a word of 32 bytes, read as ``name``."""
    bits = int(re.search(r"\d*$", name)[0] or 256)
    if name == "address":
        return "0x" + w[-20:].hex()
    if name == "bool":
        return str(any(w)).lower()
    if name.startswith(("uint", "int")):
        return str(int.from_bytes(w[32 - bits // 8 :], signed=name[0] == "i"))
    return "0x" + w[:bits].hex()


def read(d, data, at, base, path, out):
    """Plain reader of one argument, to compare with."""
    def number(p):
        if p + 32 > len(data):
            raise Broken
        return int.from_bytes(data[p : p + 32])

    name = d["type"]
    if is_dynamic(d):
        at = base + number(at)
    element, n = split_array(name)
    if element:
        if n is None:
            n, at = number(at), at + 32
            if n > len(data):
                raise Broken
        if n == 0:
            out.append((path, name, None))
        part = {**d, "type": element}
        for i in range(n):
            read(part, data, at + i * head_size(part), at, f"{path}[{i}]", out)
    elif name == "tuple":
        start = at
        for c in d["components"]:
            read(c, data, at, start, f"{path}.{c['name']}", out)
            at += head_size(c)
    elif name in ("string", "bytes"):
        n = number(at)
        if at + 32 + n > len(data):
            raise Broken
        raw = data[at + 32 : at + 32 + n]
        out.append((path, name, raw.decode() if name == "string" else "0x" + raw.hex()))
    else:
        number(at)
        out.append((path, name, scalar(name, data[at : at + 32])))


def expected_rows(logs, specs):
    rows = set()
    for r in logs:
        topics = [t.lower() for t in r.topics or []]
        for s in specs:
            if not topics or topics[0] != s.topic.lower() or s.contract_address and s.contract_address.lower() != r.address.lower():
                continue
            inputs = json.loads(s.abi)["inputs"]
            hexes = [t[2:] for t in topics] + [(r.data or "")[2:]]
            if len(topics) != 1 + sum(i["indexed"] for i in inputs) or any(len(t) != 66 for t in topics) or (r.data or "")[:2] != "0x":
                continue
            if any(len(h) % 2 or re.search("[^0-9a-fA-F]", h) for h in hexes):
                continue
            data, out, at, n = bytes.fromhex(hexes[-1]), [], 0, 0
            try:
                for i in inputs:
                    if i["indexed"]:
                        n += 1
                        plain = not is_dynamic(i) and i["type"] != "tuple" and not split_array(i["type"])[0]
                        out.append((i["name"], i["type"], scalar(i["type"], bytes.fromhex(hexes[n])) if plain else topics[n]))
                    else:
                        read(i, data, at, 0, i["name"], out)
                        at += head_size(i)
            except (Broken, UnicodeDecodeError):
                continue
            rows |= {(s.event_name, r.block_number, r.log_index, *v) for v in out}
    return rows


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_equals_a_plain_reader(spark, folder, request):
    d = request.getfixturevalue(folder)
    expected = expected_rows(tables.read_table(spark, d, "payload_logs").collect(), tables.read_table(spark, d, "payload_specs").collect())
    got = [tuple(r) for r in jobs.decode_nested_events(spark, d).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len({r[0] for r in got}) > 1


WORDS = ["address", "bool", "uint256", "uint8", "int24", "int256", "int", "bytes4", "bytes32"]


def random_type(rnd, depth):
    kind = rnd.choice(["word", "word", "bytes", "array", "tuple"][: 5 if depth else 3])
    if kind == "word":
        return {"type": rnd.choice(WORDS)}
    if kind == "bytes":
        return {"type": rnd.choice(["string", "bytes"])}
    if kind == "tuple":
        return {"type": "tuple", "components": [{**random_type(rnd, depth - 1), "name": f"c{i}"} for i in range(rnd.randint(1, 3))]}
    inner = random_type(rnd, depth - 1)
    return {**inner, "type": inner["type"] + rnd.choice(["[]", "[2]", "[]"])}


def write(d, rnd):
    """A random value of the type, encoded."""
    element, n = split_array(d["type"])
    if element:
        count = rnd.randint(0, 3) if n is None else n
        return (word(count) if n is None else "") + write_all([{**d, "type": element}] * count, rnd)
    if d["type"] == "tuple":
        return write_all(d["components"], rnd)
    if d["type"] in ("string", "bytes"):
        raw = "".join(rnd.choice("aé\n 🙂'") for _ in range(rnd.randint(0, 40))).encode()
        return word(len(raw)) + raw.hex() + "00" * (-len(raw) % 32)
    return rnd.choice([word(rnd.getrandbits(256)), word(0), word(-1), word(rnd.randint(-200, 200))])


def write_all(parts, rnd):
    at, heads, content = sum(map(head_size, parts)), "", ""
    for p in parts:
        value = write(p, rnd)
        if is_dynamic(p):
            heads += word(at + len(content) // 2)
            content += value
        else:
            heads += value
    return heads + content


def test_random_types_and_damaged_data(spark):
    # Event definitions, values and damage are made up for the test.
    rnd, logs, specs = random.Random(5), Logs(), []
    for e in range(12):
        inputs = [{**random_type(rnd, 3), "name": f"a{i}", "indexed": False} for i in range(rnd.randint(1, 3))]
        specs.append((f"Event{e}", topic(e + 1), None, json.dumps({"inputs": inputs})))
        for i in range(12):
            data = write_all(inputs, rnd)
            if i % 3 == 1 and data:
                data = data[: 2 * rnd.randrange(len(data) // 2)]
            if i % 3 == 2 and data:
                at = 64 * rnd.randrange(-(-len(data) // 64))
                data = data[:at] + word(rnd.choice([2**255, 2**32, 2**31, 64, 33, 1, 0])) + data[at + 64 :]
            logs.add(e, i, addr(1), [topic(e + 1)], "0x" + data)
            if i == 0:
                logs.rows.append(logs.rows[-1])
    rows = spark.createDataFrame(specs, tables.PAYLOAD_SPECS)
    df = logs.df(spark)
    got = [tuple(r) for r in nested.decode_nested_events(df, nested.load_nested_specs(rows)).collect()]
    expected = expected_rows(df.collect(), rows.collect())
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100


def test_rejected_logs_and_no_definitions(spark):
    spec = ("Note", topic(1), addr(9), json.dumps({"inputs": [{"name": "tag", "type": "string", "indexed": True}, {"name": "n", "type": "uint8", "indexed": False}]}))
    specs = nested.load_nested_specs(spark.createDataFrame([spec], tables.PAYLOAD_SPECS))
    logs = Logs()
    logs.add(1, 0, addr(9).upper().replace("0X", "0x"), [topic(1), "0x" + "AB" * 32], "0x" + word(513) + "ff")
    for i, (topics, data) in enumerate([([topic(1)], "0x" + word(1)), ([topic(1), topic(2)], None), ([topic(1), topic(2)], "0x"), ([topic(1), "0x12"], "0x" + word(1)),
                                        ([topic(1), topic(2)], "0x" + word(1) + "f"), ([], "0x")]):
        logs.add(2, i, addr(9), topics, data)
    logs.add(3, 0, addr(8), [topic(1), topic(2)], "0x" + word(1))
    rows = nested.decode_nested_events(logs.df(spark), specs).collect()
    assert sorted((r.block_number, r.path, r.type, r.value) for r in rows) == [(1, "n", "uint8", "1"), (1, "tag", "string", "0x" + "ab" * 32)]
    assert nested.decode_nested_events(logs.df(spark), []).count() == 0
    with pytest.raises(ValueError):
        nested.parse_type({"type": "float"})
