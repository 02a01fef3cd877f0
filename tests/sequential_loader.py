"""Sequential reference implementation of the CSV parsing and load rules, used to verify the Spark jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from portledger.schema import FACT, LOAD_TIME, STAR_TABLES, Field, Table
from tests.builders import NOW

Tables = dict[str, list[dict]]

_INTEGER_BITS = {"smallint": 15, "int": 31, "bigint": 63}
_BOOLEAN_LITERALS = dict.fromkeys("true t yes y on 1".split(), True) | dict.fromkeys(
    "false f no n off 0".split(), False
)


@dataclass
class Record:
    line_no: int
    values: dict | None
    faults: dict[str, str]


@dataclass
class File:
    target_table: str
    file_name: str
    names: list[str] | None
    records: list[Record]
    status: str = ""
    inserted: list[dict] = field(default_factory=list)


def split(line: str) -> list[str] | None:
    cells, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            cells[-1] += "" if character == '"' else character
        elif character == ",":
            cells, state = [*cells, ""], "start"
        elif character == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            cells[-1], state = cells[-1] + character, "plain"
    return None if state == "quoted" else cells


def convert(text: str, column: Field):
    if column.type == "string":
        return text.ljust(column.max_length) if column.padded else text
    text = text.strip(" ")
    try:
        if column.type == "boolean":
            return _BOOLEAN_LITERALS.get(text.lower())
        if column.type in _INTEGER_BITS and re.fullmatch(r"[+-]?\d+", text, re.ASCII):
            return (
                int(text)
                if -(2 ** _INTEGER_BITS[column.type])
                <= int(text)
                < 2 ** _INTEGER_BITS[column.type]
                else None
            )
        if column.type == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text):
            return date.fromisoformat(text)
        if column.type == "timestamp_ntz" and re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?", text
        ):
            return datetime.fromisoformat(text)
        if column.type.startswith("decimal") and re.fullmatch(r"[-+.0-9eE]+", text):
            precision, scale = map(int, re.findall(r"\d+", column.type))
            number = Decimal(text).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
            return number if abs(number) < 10 ** (precision - scale) else None
    except (ValueError, InvalidOperation):
        pass
    return None


def _validate_record(
    line_no: int,
    line: str,
    column_names: list[str] | None,
    table: Table,
    parent_keys: dict[str, set],
) -> Record:
    cells = split(line)
    if column_names is None or cells is None or len(cells) > len(column_names):
        return Record(line_no, None, {"": "malformed"})
    record = Record(line_no, {}, {})
    cells = cells + [""] * len(column_names)
    for column in table.input_fields:
        default = str(NOW) if column.default == LOAD_TIME else column.default
        text = (
            cells[column_names.index(column.name)]
            if column.name in column_names
            else default
        )
        value = record.values[column.name] = convert(text, column) if text else None
        violations = {
            "type": text and value is None,
            "length": text and column.max_length and len(text) > column.max_length,
            "required": column.required and value is None,
            "check": column.allowed and value not in column.allowed,
            "foreign_key": column.parent and value not in parent_keys[column.name],
        }
        if rule := next(
            (rule for rule, is_violated in violations.items() if is_violated), None
        ):
            record.faults[column.name] = rule
    return record


def read_files(lines: list[dict], existing_tables: Tables) -> list[File]:
    parent_keys = {
        key: {row[key] for row in existing_tables[parent]}
        for key, parent in FACT.foreign_keys.items()
    }
    lines_by_file = defaultdict(list)
    for line in lines:
        lines_by_file[line["target_table"], line["file_name"]].append(
            (line["line_no"], line["line_text"])
        )
    files = []
    for (target_table, file_name), numbered_lines in sorted(lines_by_file.items()):
        (_, header), *data_lines = sorted(numbered_lines)
        column_names, table = split(
            header.removeprefix("\N{BYTE ORDER MARK}")
        ), STAR_TABLES.get(target_table, Table(target_table, ()))
        files.append(
            File(
                target_table,
                file_name,
                column_names,
                [
                    _validate_record(line_no, text, column_names, table, parent_keys)
                    for line_no, text in data_lines
                    if text
                ],
            )
        )
    return files


def _is_rejected(file: File, existing_declaration_nos: set) -> bool:
    seen_declaration_nos = set(existing_declaration_nos)
    for record in file.records:
        declaration_no = (record.values or {}).get("declaration_no")
        if any(
            rule != "foreign_key" or declaration_no not in seen_declaration_nos
            for rule in record.faults.values()
        ):
            return True
        seen_declaration_nos.add(declaration_no)
    return False


def load(lines: list[dict], existing_tables: Tables) -> list[File]:
    """Return every file with its load status and the rows it inserts, before surrogate keys are assigned."""
    files = read_files(lines, existing_tables)
    existing_declaration_nos = {
        row["declaration_no"] for row in existing_tables[FACT.name]
    }

    def get_unique_keys(table: Table, row: dict) -> set:
        keys = {
            (table.name, key, *(row[column] for column in key))
            for key in table.unique_keys
        }
        return {key for key in keys if None not in key}

    seen_keys = {
        key
        for name, table in STAR_TABLES.items()
        for row in existing_tables[name]
        for key in get_unique_keys(table, row)
    }
    for file in files:
        if file.target_table not in STAR_TABLES:
            file.status = "UNKNOWN_TABLE"
        elif not file.records:
            file.status = "EMPTY"
        else:
            file.status = (
                "REJECTED" if _is_rejected(file, existing_declaration_nos) else "LOADED"
            )
        for record in file.records if file.status == "LOADED" else ():
            keys = get_unique_keys(STAR_TABLES[file.target_table], record.values)
            if not keys & seen_keys:
                seen_keys |= keys
                file.inserted.append(
                    {
                        "file_name": file.file_name,
                        "line_no": record.line_no,
                        **record.values,
                    }
                )
    return files
