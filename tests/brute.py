"""A plain-Python model of the decoding and state rules, used to check the Spark jobs.

It reads the same Parquet tables with pyarrow and applies the rules record by record, with no
Spark involved, so agreement between the two is evidence that the DataFrame plans say what the
rules say.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
TABLES = {
    "customers": ["id", "email", "full_name", "country", "created_at", "updated_at"],
    "products": ["id", "sku", "name", "category", "price", "stock_qty", "created_at", "updated_at"],
    "orders": ["id", "customer_id", "status", "total_amount", "created_at", "updated_at"],
    "order_items": ["id", "order_id", "product_id", "quantity", "unit_price"],
    "payments": ["id", "order_id", "method", "status", "amount", "created_at", "updated_at"],
    "inventory_events": ["id", "product_id", "change_qty", "reason", "created_at"],
}


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse_ts(text):
    if not isinstance(text, str):
        return EPOCH
    if not ISO.match(text):
        return None
    frac = re.search(r"\.(\d+)", text)
    if frac and len(frac.group(1)) > 6:
        text = text.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        t = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    t = t.astimezone(timezone.utc)
    return t.replace(microsecond=(t.microsecond // 1000) * 1000)


def to_int(v):
    if isinstance(v, bool) or v is None:
        return 0
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        try:
            return int(v.strip())
        except ValueError:
            return 0
    return 0


def to_money(v):
    if v is None:
        return Decimal("0.00")
    try:
        d = Decimal(str(v).strip())
        if not d.is_finite():
            return Decimal("0.00")
        return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal("0.00")


def to_text(v):
    if v is None:
        return ""
    return v if isinstance(v, str) else json.dumps(v)


def classify(message):
    """('dead', reason) | ('skip', None) | ('good', (envelope, image))."""
    if message is None or message.strip() == "":
        return "dead", "empty_message"
    try:
        j = json.loads(message)
    except ValueError:
        return "dead", "corrupt_json"
    if not isinstance(j, dict):
        return "dead", "corrupt_json"
    env = j["payload"] if isinstance(j.get("payload"), dict) else j
    op = env.get("op")
    if op not in ("c", "u", "d", "r"):
        return "skip", None
    img = env.get("before") if op == "d" else env.get("after")
    if not isinstance(img, dict) or isinstance(img.get("id"), bool) or not isinstance(img.get("id"), int):
        return "dead", "missing_key"
    for k in ("created_at", "updated_at"):
        v = img.get(k)
        if isinstance(v, str) and parse_ts(v) is None:
            return "dead", "bad_timestamp"
    return "good", (env, img)


class Model:
    def __init__(self, data_dir: str):
        raw = read_rows(f"{data_dir}/cdc_messages.parquet")
        self.raw = raw
        seen = {}
        for r in raw:
            table = r["topic"].rsplit(".", 1)[-1]
            if table not in TABLES:
                continue
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
        self.records = seen
        self.dead = {}
        self.parsed = {}
        for key, r in seen.items():
            kind, info = classify(r["message"])
            if kind == "dead":
                self.dead[key] = info
            elif kind == "good":
                env, img = info
                src = env.get("source") if isinstance(env.get("source"), dict) else {}
                lsn = src.get("lsn") if isinstance(src.get("lsn"), int) else None
                ts_ms = env.get("ts_ms") if isinstance(env.get("ts_ms"), int) else None
                self.parsed[key] = {
                    "table": r["topic"].rsplit(".", 1)[-1],
                    "op": env["op"],
                    "row_id": img["id"],
                    "image": img,
                    "version": lsn if lsn not in (None, 0) else ts_ms,
                    "event_time": None if ts_ms is None else EPOCH + timedelta(milliseconds=ts_ms),
                    "received": (r["received_at"], r["partition"], r["offset"]),
                }
        # Repeats of one change: the first received copy stands for it.
        changes = {}
        for p in self.parsed.values():
            k = (p["table"], p["row_id"], p["version"], p["op"])
            if k not in changes or p["received"] < changes[k]["received"]:
                changes[k] = p
        self.changes = changes

    def orders(self):
        out = []
        for (table, row_id, version, op), p in self.changes.items():
            if table != "orders":
                continue
            img = p["image"]
            out.append({
                "order_id": row_id, "customer_id": to_int(img.get("customer_id")), "status": to_text(img.get("status")),
                "total_amount": to_money(img.get("total_amount")), "created_at": parse_ts(img.get("created_at")),
                "updated_at": parse_ts(img.get("updated_at")), "_version": version,
                "is_deleted": 1 if op == "d" else 0, "event_time": p["event_time"], "op": op,
            })
        return out

    def payments(self):
        out = []
        for (table, row_id, version, op), p in self.changes.items():
            if table != "payments":
                continue
            img = p["image"]
            out.append({
                "payment_id": row_id, "order_id": to_int(img.get("order_id")), "status": to_text(img.get("status")),
                "amount": to_money(img.get("amount")), "created_at": parse_ts(img.get("created_at")),
                "_version": version, "is_deleted": 1 if op == "d" else 0, "event_time": p["event_time"],
            })
        return out

    def items(self):
        out = []
        for (table, row_id, version, op), p in self.changes.items():
            if table != "order_items":
                continue
            img = p["image"]
            q, u = to_int(img.get("quantity")), to_money(img.get("unit_price"))
            out.append({
                "order_item_id": row_id, "product_id": to_int(img.get("product_id")), "quantity": q,
                "revenue": (q * u).quantize(Decimal("0.01")), "is_deleted": 1 if op == "d" else 0,
                "event_time": p["event_time"],
            })
        return out


def rank(row):
    return (row["_version"], row["is_deleted"], row["event_time"])


def latest(rows, key, data_cols, include_deleted=False):
    groups = {}
    for r in rows:
        groups.setdefault(r[key], []).append(r)
    out = {}
    for k, rs in groups.items():
        win = max(rs, key=lambda r: (rank(r), tuple(r[c] for c in data_cols)))
        if win["is_deleted"] == 1:
            if not include_deleted:
                continue
            live = [r for r in rs if r["is_deleted"] == 0]
            if live:
                src = max(live, key=lambda r: (r["_version"], r["event_time"], tuple(r[c] for c in data_cols)))
                data = {c: src[c] for c in data_cols}
            else:
                data = {c: win[c] for c in data_cols}
        else:
            data = {c: win[c] for c in data_cols}
        out[k] = {key: k, **data, "_version": win["_version"], "is_deleted": win["is_deleted"]}
    return out


ORDER_DATA = ("customer_id", "status", "total_amount", "created_at", "updated_at")


def live_orders(model: Model, as_of: datetime | None = None):
    rows = [r for r in model.orders() if as_of is None or (r["event_time"] is not None and r["event_time"] <= as_of)]
    return latest(rows, "order_id", ORDER_DATA)


def revenue_per_minute(model: Model):
    out = {}
    for r in model.orders():
        if r["status"] == "paid" and r["is_deleted"] == 0:
            m = r["created_at"].replace(second=0, microsecond=0)
            c, s = out.get(m, (0, Decimal("0.00")))
            out[m] = (c + 1, s + r["total_amount"])
    return out


def stock_balance(catalog_rows, ledger_rows):
    opening = {r["id"]: r["stock_qty"] for r in catalog_rows}
    by_product = {}
    for e in ledger_rows:
        by_product.setdefault(e["product_id"], []).append(e)
    out = {}
    for pid, events in by_product.items():
        stock = opening.get(pid, 0)
        for e in sorted(events, key=lambda e: (e["created_at"], e["event_id"])):
            stock = max(0, stock + e["change_qty"])
            out[e["event_id"]] = stock
    return out
