"""Plain-Python versions of the order-dependent jobs, one edit at a time.

They read small inputs into memory on purpose: they are the obvious,
sequential statement of the rules, to check the set-based Spark plans.
"""

from __future__ import annotations

import math

import pandas as pd

PRODUCT_FIELDS = ("product_name", "discounted_price", "actual_price", "discount_percentage",
                  "rating", "rating_count", "currency")


TEXT_WIDTHS = {"country": 100, "city": 100, "currency": 10, "category_name": 255, "product_id": 255,
               "product_name": 255, "user_id": 255, "user_name": 255, "review_id": 255, "review_title": 255}


def _v(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if x is pd.NA or x is pd.NaT:
        return None
    return x


def apply_edits(s1: dict[str, list[dict]], edits: pd.DataFrame, before) -> dict[str, list[dict]]:
    e = edits[edits["edited_at"] < before].drop_duplicates("edit_id")
    e = e.sort_values(["edited_at", "edit_id"])
    cats = {c["category_name"]: c["category_id"] for c in s1["categories"]}
    next_cat = max(cats.values(), default=0) + 1
    products = {p["product_id"]: dict(p) for p in s1["products"]}
    users = {u["user_id"]: u["user_name"] for u in s1["users"]}
    reviews = {r["review_id"]: dict(r) for r in s1["reviews"]}
    locations = {loc["location_id"]: dict(loc) for loc in s1["locations"]}
    next_loc = max(locations, default=0) + 1
    for rec in e.to_dict("records"):
        r = {k: _v(v) for k, v in rec.items()}
        r |= {k: r[k][:n] for k, n in TEXT_WIDTHS.items() if r[k] is not None}
        ent, act, pid = r["entity"], r["action"], r["product_id"]
        if ent == "category" and act == "insert":
            name = r["category_name"]
            if name is not None and name not in cats:
                cats[name] = next_cat
                next_cat += 1
        elif ent == "product" and act == "insert":
            if None not in (pid, r["product_name"], r["actual_price"]) and pid not in products:
                row = {f: r[f] for f in PRODUCT_FIELDS}
                row.update(product_id=pid, category_id=cats.get(r["category_name"]),
                           about_product=None, product_link=None)
                products[pid] = row
        elif ent == "product" and act == "update":
            if pid in products:
                for f in PRODUCT_FIELDS:
                    if r[f] is not None:
                        products[pid][f] = r[f]
                if r["category_name"] is not None:
                    products[pid]["category_id"] = cats.get(r["category_name"])
        elif ent == "product" and act == "delete":
            if pid in products:
                del products[pid]
                reviews = {k: v for k, v in reviews.items() if v["product_id"] != pid}
                locations = {k: v for k, v in locations.items() if v["product_id"] != pid}
        elif ent == "user" and act == "insert":
            if None not in (r["user_id"], r["user_name"]) and r["user_id"] not in users:
                users[r["user_id"]] = r["user_name"]
        elif ent == "user" and act == "update":
            if r["user_id"] in users and r["user_name"] is not None:
                users[r["user_id"]] = r["user_name"]
        elif ent == "review" and act == "insert":
            rid = r["review_id"]
            if rid is not None and rid not in reviews and pid in products and r["user_id"] in users:
                reviews[rid] = {k: r[k] for k in ("review_id", "product_id", "user_id", "review_title",
                                                  "review_content")}
        elif ent == "location" and act == "insert":
            if pid in products:
                locations[next_loc] = {"location_id": next_loc, "product_id": pid,
                                       "country": r["country"], "city": r["city"]}
                next_loc += 1
    return {
        "categories": [{"category_id": i, "category_name": n} for n, i in cats.items()],
        "products": list(products.values()),
        "users": [{"user_id": k, "user_name": v} for k, v in users.items()],
        "reviews": list(reviews.values()),
        "locations": list(locations.values()),
    }


def changes_one_by_one(products: dict[str, tuple], edits: list[dict]) -> list[tuple]:
    """Updates that changed a product's prices or currency, with the values before and after."""
    now, found = dict(products), []
    for e in sorted({e["edit_id"]: e for e in edits}.values(), key=lambda e: (e["edited_at"], e["edit_id"])):
        p, values = e["product_id"], tuple(e[c] for c in ("actual_price", "discounted_price", "currency"))
        if e["entity"] != "product" or p is None:
            continue
        if e["action"] == "delete":
            now.pop(p, None)
        elif e["action"] == "insert" and e["actual_price"] is not None and e["product_name"] is not None:
            now.setdefault(p, values)
        elif e["action"] == "update" and p in now:
            old, now[p] = now[p], tuple(o if v is None else v for o, v in zip(now[p], values))
            if old != now[p]:
                found.append((e["edit_id"], p, e["edited_at"], *[x for pair in zip(old, now[p]) for x in pair]))
    return found


# ---- warehouse and star, one row at a time ----------------------------------------

OPEN = None  # set by callers to the open end timestamp

WH_TRACKED = {
    "categories": ("categories_sk", "category_id", ("category_name",)),
    "users": ("users_sk", "user_id", ("user_name",)),
    "products": ("products_sk", "product_id", ("product_name", "category_sk", "discounted_price",
                                                "actual_price", "discount_percentage", "rating",
                                                "rating_count", "about_product", "product_link",
                                                "currency")),
    "reviews": ("reviews_sk", "review_id", ("product_sk", "user_sk", "review_title", "review_content")),
    "locations": ("locations_sk", "location_id", ("product_sk", "country", "city")),
}


def _stamp(row, t, run_id, source_id, open_end):
    row.update(start_date=t, end_date=open_end, source_id=source_id, insert_id=run_id, update_id=None)
    return row


def _open(rows, open_end):
    return [r for r in rows if r["end_date"] == open_end]


def _max(rows, sk):
    return max((r[sk] for r in rows), default=0)


def _snapshot(table, src, parents, open_end):
    """Source rows with parent keys resolved against open versions; resolved flag."""
    out = {}
    if table == "categories":
        for r in src["categories"]:
            out[r["category_id"]] = (dict(category_name=r["category_name"]), True)
    elif table == "users":
        for r in src["users"]:
            out[r["user_id"]] = (dict(user_name=r["user_name"]), True)
    elif table == "products":
        cat = {c["category_id"]: c["categories_sk"] for c in _open(parents["categories"], open_end)}
        for r in src["products"]:
            sk = cat.get(r["category_id"])
            d = {k: r[k] for k in WH_TRACKED["products"][2] if k != "category_sk"}
            d["category_sk"] = sk
            out[r["product_id"]] = (d, sk is not None)
    elif table == "reviews":
        prod = {p["product_id"]: p["products_sk"] for p in _open(parents["products"], open_end)}
        usr = {u["user_id"]: u["users_sk"] for u in _open(parents["users"], open_end)}
        for r in src["reviews"]:
            psk, usk = prod.get(r["product_id"]), usr.get(r["user_id"])
            out[r["review_id"]] = (dict(product_sk=psk, user_sk=usk, review_title=r["review_title"],
                                        review_content=r["review_content"]),
                                   psk is not None and usk is not None)
    elif table == "locations":
        prod = {p["product_id"]: p["products_sk"] for p in _open(parents["products"], open_end)}
        for r in src["locations"]:
            psk = prod.get(r["product_id"])
            out[r["location_id"]] = (dict(product_sk=psk, country=r["country"], city=r["city"]),
                                     psk is not None)
    return out


def full_load(src, staged, t, run_id, bases, open_end):
    h = {}
    for table in ("categories", "users", "products", "reviews", "locations"):
        sk, key, _tr = WH_TRACKED[table]
        snap = _snapshot(table, src, h, open_end)
        rows = []
        for i, k in enumerate(sorted(k for k, (_d, ok) in snap.items() if ok), 1):
            rows.append(_stamp({sk: bases[table] + i, key: k, **snap[k][0]}, t, run_id, 1, open_end))
        h[table] = rows
    usd = [s for s in staged if s["base_currency"] == "USD" and s["fetched_at"] < t]
    pairs = sorted((p["product_id"], s["fetched_at"], p["products_sk"], s["rate"])
                   for p in h["products"] for s in usd if s["target_currency"] == p["currency"])
    h["exchange_rates"] = [_stamp({"exchange_rates_sk": bases["exchange_rates"] + i, "product_sk": psk,
                                   "fetched_at": f, "rate_to_base": rate}, t, run_id, 2, open_end)
                           for i, (_pid, f, psk, rate) in enumerate(pairs, 1)]
    return h


def _merge(table, hist, snap, t, run_id, open_end):
    sk, key, tracked = WH_TRACKED[table]
    out, inserts = [], []
    open_keys = {}
    for r in hist:
        if r["end_date"] != open_end:
            out.append(dict(r))
            continue
        open_keys[r[key]] = r
        s = snap.get(r[key])
        if s is None:
            out.append(dict(r, end_date=t, update_id=run_id))
        elif not s[1]:
            out.append(dict(r))
        elif any(r[c] != s[0][c] for c in tracked):
            out.append(dict(r, end_date=t, update_id=run_id))
            inserts.append(r[key])
        else:
            out.append(dict(r))
    inserts += [k for k, (_d, ok) in snap.items() if ok and k not in open_keys]
    base = _max(hist, sk)
    for i, k in enumerate(sorted(inserts), 1):
        out.append(_stamp({sk: base + i, key: k, **snap[k][0]}, t, run_id, 1, open_end))
    return out


def incremental_load(hist, src, staged, t, open_end):
    ids = [x for rows in hist.values() for r in rows for x in (r["insert_id"], r["update_id"])
           if x is not None]
    run_id = max(ids, default=0) + 1
    h = {}
    for table in ("categories", "users", "products", "reviews", "locations"):
        h[table] = _merge(table, hist[table], _snapshot(table, src, h, open_end), t, run_id, open_end)
    usd = [s for s in staged if s["base_currency"] == "USD" and s["fetched_at"] < t]
    latest = {}
    for s in usd:
        cur = latest.get(s["target_currency"])
        if cur is None or (s["fetched_at"], s["rate"]) > cur:
            latest[s["target_currency"]] = (s["fetched_at"], s["rate"])
    p_open = {p["product_id"]: p["products_sk"] for p in _open(h["products"], open_end)}
    wanted = {p["product_id"]: (p_open[p["product_id"]], *latest[p["currency"]])
              for p in src["products"] if p["currency"] in latest and p["product_id"] in p_open}
    rates = [dict(r) for r in hist["exchange_rates"]]
    top = {}
    for r in _open(rates, open_end):
        cur = top.get(r["product_sk"])
        if cur is None or (r["fetched_at"], r["exchange_rates_sk"]) > (cur["fetched_at"], cur["exchange_rates_sk"]):
            top[r["product_sk"]] = r
    sk_to_id = {p["products_sk"]: p["product_id"] for p in h["products"]}
    close, inserts = set(), []
    for pid, (psk, f, rate) in wanted.items():
        w = top.get(psk)
        if w is None or (w["fetched_at"], w["rate_to_base"]) != (f, rate):
            inserts.append((psk, f, rate))
            if w is not None:
                close.add(w["exchange_rates_sk"])
    for psk, w in top.items():
        if sk_to_id.get(psk) not in wanted:
            close.add(w["exchange_rates_sk"])
    for r in rates:
        if r["exchange_rates_sk"] in close:
            r.update(end_date=t, update_id=run_id)
    base = _max(hist["exchange_rates"], "exchange_rates_sk")
    for i, (psk, f, rate) in enumerate(sorted(inserts), 1):
        rates.append(_stamp({"exchange_rates_sk": base + i, "product_sk": psk, "fetched_at": f,
                             "rate_to_base": rate}, t, run_id, 2, open_end))
    h["exchange_rates"] = rates
    return h, run_id


def _dim_rows(h, open_end):
    o = {t: _open(h[t], open_end) for t in h}
    return {
        "dim_date": sorted({r["start_date"].date() for r in o["exchange_rates"]}),
        "dim_category": sorted({(r["category_id"], r["category_name"]) for r in o["categories"]}),
        "dim_product": sorted({(r["product_id"], r["product_name"]) for r in o["products"]}),
        "dim_location": sorted({(r["location_id"], r["country"], r["city"]) for r in o["locations"]},
                               key=lambda x: x[0]),
    }


def _date_row(sk, d):
    return {"date_sk": sk, "full_date": d, "year": d.year, "quarter": (d.month - 1) // 3 + 1,
            "month": d.month, "day": d.day, "day_of_week": (d.weekday() + 1) % 7}


def _dim_dict(name, sk, v):
    if name == "dim_date":
        return _date_row(sk, v)
    cols = {"dim_category": ("category_sk", "category_id", "category_name"),
            "dim_product": ("product_sk", "product_id", "product_name"),
            "dim_location": ("location_sk", "location_id", "country", "city")}[name]
    return dict(zip(cols, (sk, *v)))


_NATURAL = {"dim_date": "full_date", "dim_category": "category_id", "dim_product": "product_id",
            "dim_location": "location_id"}
_SK = {"dim_date": "date_sk", "dim_category": "category_sk", "dim_product": "product_sk",
       "dim_location": "location_sk"}


def _facts(h, dims, open_end):
    o = {t: _open(h[t], open_end) for t in h}
    prods = {p["products_sk"]: p for p in o["products"]}
    cats = {c["categories_sk"]: c for c in o["categories"]}
    locs = {}
    for loc in o["locations"]:
        locs.setdefault(loc["product_sk"], []).append(loc)
    key = {n: {r[_NATURAL[n]]: r[_SK[n]] for r in dims[n]} for n in _NATURAL}
    out = []
    for r in o["exchange_rates"]:
        p = prods.get(r["product_sk"])
        if p is None or p["category_sk"] not in cats:
            continue
        for loc in locs.get(p["products_sk"], []):
            out.append(dict(date_sk=key["dim_date"][r["start_date"].date()],
                            product_sk=key["dim_product"][p["product_id"]],
                            category_sk=key["dim_category"][cats[p["category_sk"]]["category_id"]],
                            location_sk=key["dim_location"][loc["location_id"]],
                            actual_price=p["actual_price"], discounted_price=p["discounted_price"],
                            discount_percentage=p["discount_percentage"], currency=p["currency"],
                            rate_to_base=r["rate_to_base"], _order=(p["product_id"], loc["location_id"],
                                                                    r["fetched_at"], r["exchange_rates_sk"])))
    return out


def star_full(h, open_end):
    rows = _dim_rows(h, open_end)
    dims = {n: [_dim_dict(n, i, v) for i, v in enumerate(vals, 1)] for n, vals in rows.items()}
    facts = sorted(_facts(h, dims, open_end), key=lambda f: f["_order"])
    dims["fact_pricing"] = [dict({k: v for k, v in f.items() if k != "_order"}, pricing_sk=i)
                            for i, f in enumerate(facts, 1)]
    return dims


def star_incremental(star, h, open_end):
    rows = _dim_rows(h, open_end)
    out = {n: list(v) for n, v in star.items()}
    for n, vals in rows.items():
        have = {r[_NATURAL[n]] for r in star[n]}
        base = max((r[_SK[n]] for r in star[n]), default=0)
        nat = (lambda v: v) if n == "dim_date" else (lambda v: v[0])
        new = [v for v in vals if nat(v) not in have]
        out[n] += [_dim_dict(n, base + i, v) for i, v in enumerate(new, 1)]
    stored = {(f["date_sk"], f["product_sk"], f["location_sk"]) for f in star["fact_pricing"]}
    cands = sorted((f for f in _facts(h, out, open_end)
                    if (f["date_sk"], f["product_sk"], f["location_sk"]) not in stored),
                   key=lambda f: f["_order"])
    base = max((f["pricing_sk"] for f in star["fact_pricing"]), default=0)
    out["fact_pricing"] = star["fact_pricing"] + [
        dict({k: v for k, v in f.items() if k != "_order"}, pricing_sk=base + i) for i, f in enumerate(cands, 1)]
    return out


def replay(s1, edits, staged, h1, x1, days, open_end):
    """Rows (run_date, run_id, changed_rows, appended_facts, open_products, fact_rows)."""
    import datetime as dt

    h, x, rows = h1, x1, []
    for day in days:
        at = dt.datetime.combine(day, dt.time(1, 0))
        src = apply_edits(s1, edits, at)
        h, run_id = incremental_load(h, src, staged, at, open_end)
        before = len(x["fact_pricing"])
        x = star_incremental(x, h, open_end)
        changed = sum(1 for rows_ in h.values() for r in rows_
                      if r["insert_id"] == run_id or r["update_id"] == run_id)
        rows.append((day, run_id, changed, len(x["fact_pricing"]) - before,
                     len(_open(h["products"], open_end)), len(x["fact_pricing"])))
    return rows
