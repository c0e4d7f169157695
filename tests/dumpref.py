"""A plain, character-by-character MySQL dump parser used as the tests' reference."""

from __future__ import annotations

import re

ESC = {"n": "\n", "r": "\r", "t": "\t", "0": "\x00", "Z": "\x1a"}
NAME = re.compile(r"^(.+)-([0-9]{8})-([A-Za-z_]+)\.sql\.gz$")
WIDTH = {"page": 13, "redirect": 5, "pagelinks": 4}
TYPES = {
    "page": ["int", "int", "str", "str", "int", "int", "float", "str", "str", "int", "int", "str", "str"],
    "redirect": ["int", "int", "str", "str", "str"],
    "pagelinks": ["int", "int", "str", "int"],
}


def split_tuples(line: str):
    """Return (complete tuple bodies, cut) for one INSERT line."""
    at = line.find("VALUES")
    if at < 0:
        return [], False
    s = line[at + len("VALUES"):]
    out, i, n = [], 0, len(s)
    while True:
        j = i
        while j < n and s[j] in " \t":
            j += 1
        if j < n and s[j] == ",":
            j += 1
        while j < n and s[j] in " \t":
            j += 1
        if j >= n or s[j] != "(":
            return out, False
        k, quoted = j + 1, False
        while k < n:
            c = s[k]
            if quoted:
                if c == "\\":
                    k += 2
                    continue
                if c == "'":
                    quoted = False
            elif c == "'":
                quoted = True
            elif c == "(":
                return out, False
            elif c == ")":
                break
            k += 1
        if k >= n:
            return out, True
        out.append(s[j + 1:k])
        i = k + 1


def split_fields(body: str):
    fields, cur, quoted, i = [], [], False, 0
    while i < len(body):
        c = body[i]
        if quoted:
            if c == "\\" and i + 1 < len(body):
                cur.append(body[i:i + 2])
                i += 2
                continue
            if c == "'":
                quoted = False
        elif c == "'":
            quoted = True
        elif c == ",":
            fields.append("".join(cur))
            cur = []
            i += 1
            continue
        cur.append(c)
        i += 1
    fields.append("".join(cur))
    return fields


def decode_string(raw: str) -> str:
    inner = raw[1:-1]
    out, i = [], 0
    while i < len(inner):
        c = inner[i]
        if c == "\\" and i + 1 < len(inner):
            out.append(ESC.get(inner[i + 1], inner[i + 1]))
            i += 2
        elif c == "'" and i + 1 < len(inner) and inner[i + 1] == "'":
            out.append("'")
            i += 2
        else:
            out.append(c)
            i += 1
    return "".join(out)


def decode(raw: str, kind: str):
    """Return (ok, value)."""
    if raw == "NULL":
        return True, None
    text = decode_string(raw) if raw.startswith("'") else raw
    if kind == "str":
        return True, text
    try:
        if kind == "int":
            if not re.fullmatch(r"[+-]?[0-9]+", text.strip()):
                return False, None
            return True, int(text)
        return True, float(text)
    except ValueError:
        return False, None


def parse(lines):
    """lines: iterable of (dump_file, line_no, line). Return (rows by table, rejects, tuples)."""
    rows = {t: [] for t in WIDTH}
    rejects, tuples = [], []
    for dump_file, line_no, line in lines:
        if not line.startswith("INSERT INTO"):
            continue
        m = NAME.match(dump_file)
        table = m.group(3) if m else None
        wiki = m.group(1) if m else None
        bodies, cut = split_tuples(line)
        for no, body in enumerate(bodies, start=1):
            tuples.append((dump_file, line_no, no, body))
        if table not in WIDTH:
            continue
        if cut:
            rejects.append((dump_file, line_no, len(bodies) + 1, "incomplete"))
        for no, body in enumerate(bodies, start=1):
            fields = split_fields(body)
            if len(fields) != WIDTH[table]:
                rejects.append((dump_file, line_no, no, "field_count"))
                continue
            decoded = [decode(f, k) for f, k in zip(fields, TYPES[table])]
            if not all(ok for ok, _ in decoded):
                rejects.append((dump_file, line_no, no, "bad_value"))
                continue
            rows[table].append((wiki, *[v for _, v in decoded]))
    return rows, rejects, tuples
