"""Reports without reference SQL, checked against plain-Python recomputations on collected rows.

The catalog and links come from the Spark jobs (their parsing is tested on
its own); every report derived from them is recomputed here by brute force,
and the reports over raw logs are recomputed from the Parquet rows directly.
"""

from __future__ import annotations

import collections
import math
import re
import urllib.parse

import pyarrow.parquet as pq
import pytest

from tableharvest.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def catalog(spark, folder):
    return [r.asDict() for r in reports.discover_catalog(spark, folder).collect()]


@pytest.fixture(scope="module")
def links(spark, folder):
    return [r.asDict() for r in reports.resolve_workbook_links(spark, folder).collect()]


def _raw(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _unique_by_id(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["response_id"], r)
    return list(seen.values())


def _host(url):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", url or "")
    return (m.group(1).lower() or None) if m else None


def _status_class(code):
    return "transport_error" if code is None else f"{code // 100}xx"


def _decoded_pages(folder):
    best = {}
    for r in _raw(folder, "crawl_responses"):
        if r["status_code"] != 200 or not r["body"] or r["attempt"] > 5:
            continue
        key = (-r["run_id"], r["attempt"], r["response_id"])
        if r["url"] not in best or key < best[r["url"]][0]:
            best[r["url"]] = (key, r)
    return {u: r for u, (_, r) in best.items()}


def test_decode_pages(spark, folder):
    got = {r["url"]: r for r in reports.decode_pages(spark, folder).collect()}
    expected = _decoded_pages(folder)
    assert set(got) == set(expected)
    for url, r in expected.items():
        assert (got[url]["run_id"], got[url]["response_id"], got[url]["html"]) == (
            r["run_id"], r["response_id"], r["body"].decode("latin-1"))


def test_catalog_counts(spark, folder, catalog):
    expected = {}
    for year in {r["year"] for r in catalog} | {None}:
        rows = [r for r in catalog if year is None or r["year"] == year]
        expected[year] = (len(rows), len({r["url"] for r in rows}))
    got = {r["year"]: (r["tables"], r["distinct_urls"]) for r in reports.catalog_counts(spark, folder).collect()}
    assert got == expected


def test_duplicate_catalog_entries(spark, folder, catalog):
    groups = collections.defaultdict(list)
    for r in catalog:
        if r["table_number"] is not None:
            groups[(r["year"], r["table_number"])].append(r["url"])
    expected = {k: (len(v), len(set(v)), sorted(set(v))) for k, v in groups.items() if len(v) > 1}
    got = {(r["year"], r["table_number"]): (r["rows"], r["urls"], list(r["url_list"]))
           for r in reports.duplicate_catalog_entries(spark, folder).collect()}
    assert got == expected


def test_catalog_year_diff(spark, folder, catalog):
    numbers = collections.defaultdict(set)
    for r in catalog:
        if r["table_number"] is not None:
            numbers[r["year"]].add(r["table_number"])
    years = sorted(numbers, key=lambda y: (int(y[1:3]), y))
    expected = {
        cur: (prev, len(numbers[cur] - numbers[prev]), len(numbers[prev] - numbers[cur]),
              len(numbers[cur] & numbers[prev]))
        for prev, cur in zip(years, years[1:])
    }
    got = {r["year"]: (r["previous_year"], r["added"], r["dropped"], r["retained"])
           for r in reports.catalog_year_diff(spark, folder).collect()}
    assert got == expected


def test_link_coverage(spark, folder, links):
    expected = {}
    for year in {r["year"] for r in links} | {None}:
        rows = [r for r in links if year is None or r["year"] == year]
        with_excel = sum(1 for r in rows if r["excel_url"])
        by = collections.Counter(r["excel_url_source"] for r in rows)
        expected[year] = (len(rows), with_excel, len(rows) - with_excel, by["page"],
                          by["page_url_construction"], by["direct_construction"])
    got = {r["year"]: tuple(r)[1:] for r in reports.link_coverage(spark, folder).collect()}
    assert got == expected


def test_title_changes_across_years(spark, folder, links):
    per_key = {}
    for r in links:
        if r["table_number"] is None:
            continue
        title = re.sub(r"\s+", " ", r["table_title"] or "").strip().lower()
        title = re.sub(r": selected years.*$", "", title, flags=re.S)
        key = (r["table_number"], r["year"])
        per_key[key] = min(per_key.get(key, title), title)
    by_number = collections.defaultdict(dict)
    for (number, year), title in per_key.items():
        by_number[number][year] = title
    expected = {
        n: (len(ys), len(set(ys.values())), min(ys), max(ys))
        for n, ys in by_number.items() if len(set(ys.values())) >= 2
    }
    got = {r["table_number"]: tuple(r)[1:] for r in reports.title_changes_across_years(spark, folder).collect()}
    assert got == expected


def test_number_rows_is_dense_in_menu_order(spark, folder, links):
    got = reports.number_rows(spark, folder).collect()
    ordered = sorted(got, key=lambda r: (r["menu_seq"], r["link_pos"]))
    assert [r["row_index"] for r in ordered] == list(range(1, len(links) + 1))


def _rank_ok(values, q, reported, tolerance=0.01):
    """Whether ``reported`` sits within ``tolerance`` of the group size of the exact rank."""
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < reported)
    hi = sum(1 for v in values if v <= reported)
    target = q * n
    slack = max(1.0, tolerance * n)
    return lo - slack <= target <= hi + slack


def test_fetch_latency_quantiles(spark, folder):
    groups = collections.defaultdict(list)
    for r in _unique_by_id(_raw(folder, "workbook_responses")):
        groups[(_host(r["url"]), _status_class(r["status_code"]))].append(r["elapsed_s"])
    got = reports.fetch_latency_quantiles(spark, folder).collect()
    assert {(r["host"], r["status_class"]) for r in got} == set(groups)
    for r in got:
        values = groups[(r["host"], r["status_class"])]
        assert r["attempts"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, r[col])


def test_distinct_urls_approx(spark, folder):
    urls, requests = collections.defaultdict(set), collections.defaultdict(set)
    for r in _raw(folder, "workbook_responses"):
        urls[r["run_id"]].add(r["url"])
        requests[r["run_id"]].add(r["request_id"])
    got = {r["run_id"]: r for r in reports.distinct_urls_approx(spark, folder).collect()}
    assert set(got) == set(urls)
    for run, r in got.items():
        assert r["requests"] == len(requests[run])
        assert abs(r["distinct_urls"] - len(urls[run])) <= max(1, math.ceil(0.06 * len(urls[run])))


def test_reachable_pages(spark, folder):
    pages = _decoded_pages(folder)
    anchors = collections.defaultdict(set)
    for r in reports.page_anchors(spark, folder).collect():
        if r["href"] is not None:
            target = urllib.parse.urljoin(r["url"], r["href"]).split("#", 1)[0]
            anchors[r["url"]].add(target)
    depth = {u: 0 for u in pages if "menu_tables.asp" in u}
    frontier = set(depth)
    d = 0
    while frontier:
        d += 1
        nxt = {t for u in frontier for t in anchors[u] if t in pages and t not in depth}
        for t in nxt:
            depth[t] = d
        frontier = nxt
    in_links = {u: sum(1 for s in depth if u in anchors[s]) for u in depth}
    got = {r["url"]: (r["depth"], r["in_links"]) for r in reports.reachable_pages(spark, folder).collect()}
    assert got == {u: (depth[u], in_links[u]) for u in depth}


def test_crawl_coverage_by_year(spark, folder, catalog, links):
    pages = _decoded_pages(folder)
    responses = _raw(folder, "workbook_responses")
    requested = {r["url"] for r in responses}
    ok = {r["url"] for r in responses if r["status_code"] == 200 and r["content"] is not None
          and len(r["content"]) >= 5000}
    expected = {}
    for year in {r["year"] for r in catalog}:
        rows = [r for r in catalog if r["year"] == year]
        resolved = [r for r in links if r["year"] == year and r["excel_url"] is not None]
        menus = {r["menu_url"] for r in rows if r["menu_url"] in pages}
        menus |= {u for u in pages if re.search(rf"20{year[1:]}menu_tables\.asp", u)}
        expected[year] = (
            len(menus), len(rows), sum(1 for r in rows if r["url"] in pages), len(resolved),
            sum(1 for r in resolved if r["excel_url"] in requested),
            sum(1 for r in resolved if r["excel_url"] in ok),
        )
    got = {r["year"]: tuple(r)[1:] for r in reports.crawl_coverage_by_year(spark, folder).collect()}
    assert got == expected


def _valid_workbook(url, content):
    if content is None or len(content) < 5000:
        return False
    seg = re.sub(r"[?#].*$", "", url).rsplit("/", 1)[-1]
    ext = seg.rsplit(".", 1)[-1].lower() if "." in seg else None
    if ext == "xlsx":
        return content.startswith(b"PK")
    return content.startswith(b"PK") or content.startswith(bytes.fromhex("D0CF11E0"))


def test_recrawl_candidates(spark, folder, catalog, links):
    import datetime as dt

    cutoff = reports.RUN_TS.replace(tzinfo=None) - dt.timedelta(days=56)  # the tables hold UTC times without a zone
    page_ok, book_ok = {}, {}
    for r in _raw(folder, "crawl_responses"):
        if r["status_code"] == 200 and r["body"] and r["attempt"] <= 5:
            page_ok[r["url"]] = max(page_ok.get(r["url"], r["fetched_at"]), r["fetched_at"])
    for r in _raw(folder, "workbook_responses"):
        if r["status_code"] == 200 and _valid_workbook(r["url"], r["content"]):
            book_ok[r["url"]] = max(book_ok.get(r["url"], r["fetched_at"]), r["fetched_at"])
    expected = {}
    for kind, urls, seen in (("page", {r["url"] for r in catalog}, page_ok),
                             ("workbook", {r["excel_url"] for r in links if r["excel_url"]}, book_ok)):
        for u in urls:
            last = seen.get(u)
            if last is None:
                expected[(kind, u)] = (None, "never_ok")
            elif last < cutoff:
                expected[(kind, u)] = (last, "stale")
    got = {(r["kind"], r["url"]): (r["last_ok"], r["reason"]) for r in reports.recrawl_candidates(spark, folder).collect()}
    assert got == expected


def test_payload_size_quantiles(spark, folder):
    groups = collections.defaultdict(list)
    for r in _unique_by_id(_raw(folder, "workbook_responses")):
        if r["status_code"] == 200 and _valid_workbook(r["url"], r["content"]):
            m = re.search(r"/d(\d{2})", re.sub(r"^[a-z]+://[^/]*", "", re.sub(r"[?#].*$", "", r["url"])))
            fmt = "xls" if r["content"].startswith(bytes.fromhex("D0CF11E0")) else "xlsx"
            groups[(f"d{m.group(1)}" if m else None, fmt)].append(len(r["content"]))
    got = reports.payload_size_quantiles(spark, folder).collect()
    assert {(r["year"], r["format"]) for r in got} == set(groups)
    for r in got:
        sizes = groups[(r["year"], r["format"])]
        assert (r["payloads"], r["total_bytes"]) == (len(sizes), sum(sizes))
        assert _rank_ok(sizes, 0.5, r["p50"]) and _rank_ok(sizes, 0.95, r["p95"])


def _zip_facts(path, content):
    import io
    import xml.etree.ElementTree as ET
    import zipfile

    props = {k: None for k in ("creator", "last_modified_by", "created", "modified", "title")}
    sheets = None
    if not path.lower().endswith(".xlsx"):
        return props, sheets
    names = {"creator": "{http://purl.org/dc/elements/1.1/}creator",
             "title": "{http://purl.org/dc/elements/1.1/}title",
             "last_modified_by": "{http://schemas.openxmlformats.org/package/2006/metadata/core-properties}lastModifiedBy",
             "created": "{http://purl.org/dc/terms/}created",
             "modified": "{http://purl.org/dc/terms/}modified"}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            try:
                root = ET.fromstring(z.read("docProps/core.xml"))
                for key, tag in names.items():
                    found = root.find(tag)
                    props[key] = found.text if found is not None and found.text else None
            except Exception:
                props = {k: None for k in props}
            try:
                book = ET.fromstring(z.read("xl/workbook.xml"))
                # Element names are compared without their namespace: some writers omit it.
                local = lambda tag: tag.rsplit("}", 1)[-1]
                holders = [e for e in book.iter() if local(e.tag) == "sheets"]
                sheets = sum(1 for h in holders for c in h if local(c.tag) == "sheet")
            except Exception:
                sheets = None
    except Exception:
        pass
    return props, sheets


def test_workbook_properties_and_sheet_counts(spark, folder):
    stored = _raw(folder, "stored_files")
    expected = {r["file_path"]: _zip_facts(r["file_path"], r["content"]) for r in stored}
    props = {r["file_path"]: r.asDict() for r in reports.workbook_properties(spark, folder).collect()}
    sheets = {r["file_path"]: r["number_of_sheets"] for r in reports.sheet_counts(spark, folder).collect()}
    assert set(props) == set(expected) == set(sheets)
    for path, (p, n) in expected.items():
        assert {k: props[path][k] for k in p} == p, path
        assert sheets[path] == n, path


def test_request_spacing(spark, folder):
    per_group = collections.defaultdict(list)
    for r in _unique_by_id(_raw(folder, "workbook_responses")):
        if r["run_id"] is not None:
            per_group[(_host(r["url"]), r["run_id"])].append((r["fetched_at"], r["response_id"]))
    expected = {}
    for key, sent in per_group.items():
        times = [t for t, _ in sorted(sent)]
        gaps = sorted((b - a).total_seconds() for a, b in zip(times, times[1:]))
        under = sum(g < 3.0 for g in gaps)
        median = gaps[math.ceil(0.5 * len(gaps)) - 1] if gaps else None
        expected[key] = (len(times), len(gaps), gaps[0] if gaps else None, median, under,
                         under / len(gaps) if gaps else None)
    got = {(r["host"], r["run_id"]): tuple(r)[2:] for r in reports.request_spacing(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, row in got.items():
        want = expected[key]
        assert row[:2] == want[:2] and row[4] == want[4]
        for a, b in ((row[2], want[2]), (row[3], want[3]), (row[5], want[5])):
            assert (a is None and b is None) or math.isclose(a, b, abs_tol=1e-6)


def _md_lines(folder):
    for doc in _raw(folder, "repo_texts"):
        name = doc["path"].rsplit("/", 1)[-1]
        if "." not in name or name.rsplit(".", 1)[-1].lower() != "md":
            continue
        lines = re.split(r"\r?\n", doc["text"])
        if lines and lines[-1] == "":
            lines = lines[:-1]
        for i, line in enumerate(lines, 1):
            yield doc["path"], i, line


def _normalise(path):
    out = []
    for seg in path.split("/"):
        if seg in ("", "."):
            continue
        if seg == ".." and out and out[-1] != "..":
            out.pop()
        else:
            out.append(seg)
    return "/".join(out)


def test_broken_links(spark, folder):
    paths = [d["path"] for d in _raw(folder, "repo_texts")]
    known = set(paths) | {"/".join(p.split("/")[:n]) for p in paths for n in range(1, len(p.split("/")))}
    anchors = collections.defaultdict(set)
    links = []
    for path, line_no, line in _md_lines(folder):
        heading = re.match(r"^#{1,6}\s+", line)
        if heading:
            slug = re.sub(r"[^a-z0-9 \-]", "", line[heading.end():].lower()).replace(" ", "-")
            slug = re.sub(r"-+", "-", slug).strip("-")
            if slug:
                anchors[path].add(slug)
        for pos, m in enumerate(re.finditer(r"\[([^\]]+)\]\(([^)]+)\)", line), 1):
            links.append((path, line_no, pos, m.group(2)))
    expected = set()
    for path, line_no, pos, target in links:
        if re.match(r"^(https?:|mailto:|tel:)", target):
            continue
        file_part, _, fragment = target.partition("#")
        folder_of = path.rsplit("/", 1)[0] if "/" in path else ""
        resolved = path if file_part == "" else _normalise(f"{folder_of}/{file_part}")
        if resolved not in known:
            expected.add((path, line_no, pos, target, "missing target"))
        elif resolved.lower().endswith(".md") and "#" in target and fragment and fragment not in anchors[resolved]:
            expected.add((path, line_no, pos, target, "missing anchor"))
    got = {tuple(r) for r in reports.broken_links(spark, folder).collect()}
    assert got == expected
