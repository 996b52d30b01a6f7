"""Plain-Python, one-request-at-a-time models of the shop's rules, for brute-force tests."""

from __future__ import annotations

import csv
import io
import json
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

POSITIVE = re.compile(r"[1-9][0-9]*")
EMAIL = re.compile(r"[A-Za-z0-9_][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
PRICE = re.compile(r"[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?[ \t\n\x0b\f\r]*")


def fold(text: str) -> str:
    """Approximation of a case- and accent-blind comparison key."""
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).casefold()


def positive(value, limit: int):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        text = str(value)
    elif isinstance(value, str):
        text = value
    else:
        return None
    if not POSITIVE.fullmatch(text):
        return None
    number = int(text)
    return number if number <= limit else None


def validate_order(body, product_ids):
    """(items, error) for one order request body."""
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict) or not isinstance(doc.get("requests"), list):
        return None, "Field requests is missing."
    items = []
    for n, item in enumerate(doc["requests"]):
        if not isinstance(item, dict) or "id" not in item:
            return None, f"Product id is missing for request number {n}."
        if "quantity" not in item:
            return None, f"Product quantity is missing for request number {n}."
        pid = positive(item["id"], 2**63 - 1)
        if pid is None:
            return None, f"Invalid product id for request number {n}."
        qty = positive(item["quantity"], 2**31 - 1)
        if qty is None:
            return None, f"Invalid product quantity for request number {n}."
        if pid not in product_ids:
            return None, f"Invalid product for request number {n}."
        items.append((pid, qty))
    return items, None


def command_id(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict) or "id" not in doc:
        return None, True
    return positive(doc["id"], 2**63 - 1), False


def apply_log(statuses: dict, commands):
    """Fold (seq, action, body) commands in seq order; returns outcomes by seq."""
    outcomes = {}
    for seq, action, body in sorted(commands):
        oid, missing = command_id(body)
        if missing:
            outcomes[seq] = (oid, "Missing order id.")
            continue
        want, becomes = ("CREATED", "PENDING") if action == "pick_up" else ("PENDING", "COMPLETE")
        if oid is not None and statuses.get(oid) == want:
            statuses[oid] = becomes
            outcomes[seq] = (oid, None)
        else:
            outcomes[seq] = (oid, "Invalid order id.")
    return outcomes


def validate_signups(signups, emails):
    """{seq: error} for signups applied one at a time against ``emails``."""
    taken = {fold(e) for e in emails}
    result = {}
    for seq, forename, surname, email, password, _role in sorted(signups):
        error = None
        for field, value in (("forename", forename), ("surname", surname), ("email", email),
                             ("password", password)):
            if value is None or value == "":
                error = f"Field {field} is missing."
                break
        if error is None and not EMAIL.fullmatch(email):
            error = "Invalid email."
        if error is None and len(password) < 8:
            error = "Invalid password."
        if error is None and fold(email) in taken:
            error = "Email already exists."
        if error is None:
            for field, value in (("forename", forename), ("surname", surname), ("email", email)):
                if len(value) > 256:
                    error = f"Field {field} is too long."
                    break
        if error is None:
            taken.add(fold(email))
        result[seq] = error
    return result


def parse_price(text):
    if text is None or not PRICE.fullmatch(text):
        return None
    try:
        value = Decimal(text.rstrip()).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None
    return value if value < Decimal(10) ** 14 else None


def catalog_rows(content):
    return list(csv.reader(io.StringIO(content)))


def record_error(n, row, names_taken, seen_in_file):
    if len(row) < 3:
        return f"Incorrect number of values on line {n}."
    if parse_price(row[2]) is None:
        return f"Incorrect price on line {n}."
    if fold(row[1]) in names_taken or fold(row[1]) in seen_in_file:
        return f"Product {row[1]} already exists."
    if len(row[1]) > 256:
        return "Field name is too long."
    if any(len(t) > 256 for t in row[0].split("|")):
        return "Field category is too long."
    return None


def import_sequential(uploads, product_names):
    """{upload_id: error} applying uploads one at a time in upload_id order."""
    taken = {fold(n) for n in product_names}
    result = {}
    for upload_id, content in sorted(uploads):
        rows = catalog_rows(content)
        error, seen = None, set()
        for n, row in enumerate(rows):
            error = record_error(n, row, taken, seen)
            if error:
                break
            seen.add(fold(row[1]))
        if error is None:
            taken |= {fold(r[1]) for r in rows}
        result[upload_id] = error
    return result


def import_batch(uploads, products, categories):
    """Batch catalog import: (errors by upload, new products, new categories, new links).

    ``uploads`` is [(upload_id, content)], ``products`` [(product_id, name)],
    ``categories`` [(category_id, name)].
    """
    taken = {fold(n) for _, n in products}
    parsed = {u: catalog_rows(c) for u, c in sorted(uploads)}
    errors, clean = {}, []
    for u, rows in parsed.items():
        seen, error = set(), None
        for n, row in enumerate(rows):
            error = record_error(n, row, taken, seen)
            if len(row) >= 2:
                seen.add(fold(row[1]))
            if error:
                break
        errors[u] = error
        if error is None:
            clean.append(u)
    holder = {}
    for u in clean:
        for row in parsed[u]:
            holder.setdefault(fold(row[1]), u)
    for u in clean:
        for row in parsed[u]:
            if holder[fold(row[1])] < u:
                errors[u] = f"Product {row[1]} already exists."
                break
    accepted = [u for u in sorted(parsed) if errors[u] is None]
    next_id = max([p for p, _ in products], default=0)
    new_products, ids = [], {}
    for u in accepted:
        for n, row in enumerate(parsed[u]):
            next_id += 1
            ids[(u, n)] = next_id
            new_products.append((next_id, row[1], parse_price(row[2])))
    known = {}
    for cid, name in sorted(categories):
        known.setdefault(fold(name), cid)
    next_cat = max([c for c, _ in categories], default=0)
    new_categories = []
    for u in accepted:
        for row in parsed[u]:
            for token in row[0].split("|"):
                if fold(token) not in known:
                    next_cat += 1
                    known[fold(token)] = next_cat
                    new_categories.append((next_cat, token))
    links = sorted(
        (ids[(u, n)], known[fold(t)])
        for u in accepted for n, row in enumerate(parsed[u]) for t in row[0].split("|")
    )
    return errors, new_products, new_categories, links
