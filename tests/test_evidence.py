"""The pages, manifests and documents built in these tests are synthetic, and many are deliberately malformed."""

import base64
import hashlib
import json
import re

import pytest

from fairfold.errors import VerificationError
from fairfold.functions import json_documents
from fairfold.functions.json_documents import diff_json_strings
from fairfold.operators.comparison import compare_documents
from fairfold.plans import evidence
from fairfold.sources.results import get_latest_run
from tests.support import assert_same_rows, records, write_test_table

DIGESTS = {
    "source_commit": "a" * 40,
    "source_tree": "b" * 40,
    "notebook_sha256": "c" * 64,
    "input_sha256": "d" * 64,
}
FILES = {
    "n.ipynb": b"notebook",
    "r.html": b"page",
    "a/f.png": b"figure",
    "empty": b"",
    "lost": None,
}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def image(data: str = "QUJD", image_format: str = "png") -> str:
    return f'<img src="data:image/{image_format};base64,{data}">'


def make_manifest_entry(file: str, **overrides) -> dict:
    return {
        "path": file,
        "sha256": sha256(FILES[file] or b""),
        "bytes": len(FILES[file] or b""),
        "alt": "A curve",
    } | overrides


def manifest(
    *assets, notebook=make_manifest_entry("n.ipynb"), **page_overrides
) -> dict:
    return {
        "schema_version": 1,
        "source": {"notebook": notebook},
        "artifact": make_manifest_entry(
            "r.html", **{"assets": assets, **page_overrides}
        ),
    }


def write_bundles(data_dir, output_dir, manifests) -> str:
    texts = [
        json.dumps(document) if isinstance(document, dict) else document
        for document in manifests
    ]
    files = [
        {"bundle_id": bundle_id, "file_path": path, "payload": payload}
        for bundle_id in range(len(texts))
        for path, payload in FILES.items()
    ]
    write_test_table(data_dir, "evidence_files", files, output_dir)
    return write_test_table(
        data_dir,
        "evidence_bundles",
        [
            {"bundle_id": bundle_id, "manifest": text}
            for bundle_id, text in enumerate(texts)
        ],
        output_dir,
    )


def test_build_converts_pages_to_static_html(spark, data_dir, tmp_path):
    head = "<head><SCRIPT a>x\n</Script><scripted/><script>open"
    head += "<style>URL( data:image/svg+xml;base64,AA== )</style></head>"
    body = """<IMG alt="1" id=f\n  SRC="data:image/JPEG;base64,QQ==" ALT = '2' alt="3"/><script>stays</script>"""
    unchanged_html = '<img data-src="data:image/png;base64,QQ=="><imgs src="data:image/png;base64,QQ==">'
    unchanged_html += 'url("data:image/png;base64,AA==")'
    reports = [
        {"html": head + body + unchanged_html + image(), "alt_texts": ["$1 \\ <&\"'>"]},
        {
            "html": "</head>" + image() * 101,
            "tool_versions": [{"tool": "t", "tool_version": v} for v in "12"]
            + [None, {}],
        },
        {"html": "</HEAD>"},
        {"html": None},
        {"html": "</head>" + image("QUJ"), "source_tree": None},
        {"html": "</head>", "source_commit": "a" * 40 + "\n"},
        {
            "html": "</head>" + image(),
            "alt_texts": [
                "\N{EM SPACE}NO description has been provided for this image\n"
            ],
        },
    ]
    input_dir = write_test_table(
        data_dir,
        "report_pages",
        [
            {"report_id": report_id, **DIGESTS, **report}
            for report_id, report in enumerate(reports)
        ],
        tmp_path,
    )
    built_pages = sorted(
        evidence.evidence_build(spark, input_dir, str(tmp_path / "out")).collect()
    )

    assert [row.status for row in built_pages] == [
        "ok",
        "ok",
        "no_head",
        "no_head",
        "bad_image",
        "bad_digest",
        "bad_alt",
    ]
    assert built_pages[0].html == (
        "<head><scripted/><script>open<style>none</style></head>"
        '<img id=f alt="$1 \\ &lt;&amp;&quot;&#x27;&gt;" src="assets/figure-01.jpg" alt="3"/><script>stays</script>'
        f'{unchanged_html}<img alt="Figure 02" src="assets/figure-02.png">'
    )
    assert built_pages[1].asset_count == 101 and built_pages[1].html.endswith(
        'src="assets/figure-101.png">'
    )
    assert all(row[2:] == (None,) * 4 for row in built_pages[2:])
    run = get_latest_run(spark, str(tmp_path / "out"))
    assert run.read("quarantine").count() == 5
    assert json.loads(run.read("manifests").where("bundle_id = 1").first().manifest)[
        "environment"
    ] == {"t": "2"}


def test_published_files_match_their_manifests(spark, data_dir, tmp_path):
    built_pages = {
        row.report_id: row
        for row in evidence.evidence_build(spark, data_dir, str(tmp_path))
        .where("status = 'ok'")
        .collect()
    }
    run = get_latest_run(spark, str(tmp_path))
    file_hashes = {
        (row.bundle_id, row.file_path): sha256(row.payload)
        for row in run.read("files").collect()
    }
    manifest_hashes = {}
    for bundle_id, text in run.read("manifests").collect():
        page = json.loads(text)["artifact"]
        assert (page["sha256"], page["bytes"], len(page["assets"])) == built_pages[
            bundle_id
        ][-3:]
        manifest_hashes |= {
            (bundle_id, entry["path"]): entry["sha256"]
            for entry in [page, *page["assets"]]
        }
    assert built_pages and manifest_hashes == file_hashes


def test_extracted_figures_decode_to_the_embedded_bytes(spark, data_dir):
    expected = []
    for report in records(data_dir, "report_pages"):
        encoded_images = re.findall(
            r'(?i)<img\b[^>]*\ssrc="data:image/(?:png|jpe?g|webp);base64,([^"]+)"',
            report["html"] or "",
        )
        for figure_no, data in enumerate(encoded_images, 1):
            try:
                content = base64.b64decode(data, validate=True)
                expected.append(
                    (report["report_id"], figure_no, sha256(content), len(content))
                )
            except ValueError:
                expected.append((report["report_id"], figure_no, None, None))
    assert_same_rows(
        evidence.html_extract_images(spark, data_dir).drop("asset_path", "alt"),
        expected,
    )


def test_asset_audit_reports_first_error_per_entry(spark, data_dir, tmp_path):
    cases = [
        ("ok", make_manifest_entry("a/f.png", path="./b/..//a/f.png", bytes=6.0)),
        ("ok", make_manifest_entry("empty", alt=7)),
        *(("bad_entry", entry) for entry in ("a/f.png", None, [])),
        *(
            ("path_escapes", make_manifest_entry("a/f.png", path=path))
            for path in ("/a/f.png", "../a/f.png", "a/../../a/f.png")
        ),
        *(
            ("missing", make_manifest_entry("a/f.png", path=path))
            for path in ("A/F.PNG", "lost", "", None, 5)
        ),
        (
            "hash_differs",
            make_manifest_entry("a/f.png", sha256=sha256(b"figure").upper()),
        ),
        *(
            ("size_differs", make_manifest_entry("a/f.png", bytes=size))
            for size in ("6", 7, None)
        ),
        *(
            ("bad_alt", make_manifest_entry("a/f.png", alt=alt))
            for alt in (
                None,
                " \t\xa0",
                "No description has been provided for this image ",
            )
        ),
    ]
    input_dir = write_bundles(
        data_dir,
        tmp_path,
        [manifest(*(entry for _, entry in cases)) | {"schema_version": 9}],
    )
    audit = sorted(evidence.manifest_asset_audit(spark, input_dir).collect())
    assert [row.status for row in audit] == [status for status, _ in cases]
    assert audit[0].asset_path == "./b/..//a/f.png"


def test_verification_reports_first_error_per_bundle(spark, data_dir, tmp_path):
    cases = [
        (
            "ok",
            manifest(
                make_manifest_entry("a/f.png"),
                notebook=make_manifest_entry("n.ipynb", bytes=1),
            ),
        ),
        ("ok", manifest() | {"artifact": make_manifest_entry("r.html")}),
        ("ok", '{"schema_version": 0, ' + json.dumps(manifest())[1:]),
        *(
            ("unreadable", text)
            for text in (
                None,
                "[]",
                json.dumps(manifest())[:-1],
                json.dumps(manifest()) + "}",
            )
        ),
        ("bad_version", manifest() | {"schema_version": True}),
        ("incomplete", manifest() | {"source": []}),
        ("notebook_missing", manifest(notebook={})),
        (
            "notebook_hash",
            manifest(notebook=make_manifest_entry("n.ipynb", sha256=None), bytes=0),
        ),
        ("page_missing", manifest(path="../r.html")),
        ("page_hash", manifest(sha256="0")),
        ("page_size", manifest(bytes=5, assets={})),
        *(
            ("bad_asset_list", manifest(assets=invalid_assets))
            for invalid_assets in (None, {}, "[]")
        ),
        (
            "bad_asset",
            manifest(
                make_manifest_entry("empty"), make_manifest_entry("lost"), "entry"
            ),
        ),
    ]
    input_dir = write_bundles(data_dir, tmp_path, [document for _, document in cases])
    with pytest.raises(VerificationError, match="bundle 3.*unreadable"):
        evidence.evidence_verify(spark, input_dir, str(tmp_path / "out"), strict=True)
    report = sorted(
        get_latest_run(spark, str(tmp_path / "out")).read("report").collect()
    )
    assert [row.status for row in report] == [status for status, _ in cases]
    assert [row[2:] for row in report] == [(None, None)] * (len(cases) - 1) + [
        (2, "missing")
    ]


def test_canonical_json_normalizes_documents(spark, data_dir, tmp_path):
    cases = {
        ' {"b": [], "a": 0, "a": {}} ': '{"a":{},"b":[]}',
        "[1.0, 2E0, 0.00001, 25e15, 12345678901234567890123]": "[1.0,2.0,1e-05,2.5e+16,12345678901234567890123]",
        '{"\\ud835\\udefc": "\\u00e9\\/\\u001F\\n", "\\uff5a": null}': '{"ｚ":null,"𝛼":"é/\\u001f\\n"}',
        **dict.fromkeys(["[NaN]", "{} {}", '"\\ud800"', ""]),
    }
    bundles = [
        {"bundle_id": bundle_id, "manifest": text, "committed_metrics": canonical}
        for bundle_id, (text, canonical) in enumerate(cases.items())
    ]
    actual = evidence.canonical_json(
        spark, write_test_table(data_dir, "evidence_bundles", bundles, tmp_path)
    )
    expected = [
        (
            bundle_id,
            name,
            expected_json,
            expected_json and sha256(expected_json.encode()),
        )
        for bundle_id, canonical in enumerate(cases.values())
        for name, expected_json in [
            ("manifest", canonical),
            ("committed_metrics", canonical),
            ("rebuilt_metrics", None),
        ]
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "left, right, expected",
    [
        ('{"a": 1, "b": [1E0]}', '{"b": [1.000000001], "a": 0, "a": 1.0}', []),
        (
            '{"a": [1, "x", true, null]}',
            '{"a": [1.1, "X", 1, null]}',
            [("$.a[0]", "value"), ("$.a[1]", "value"), ("$.a[2]", "type")],
        ),
        (
            '[{"a": 1}, [1]]',
            '[{"a": 2, "b": 1}, [2, 3]]',
            [("$[0]", "keys"), ("$[1]", "length")],
        ),
        ("{", "{", [("$", "unreadable")]),
        ("1", None, [("$", "unreadable")]),
    ],
)
def test_json_diff_reports_path_and_difference_type(left, right, expected):
    assert [
        tuple(difference.values()) for difference in diff_json_strings(left, right)
    ] == expected


def test_spark_compares_flattened_documents(spark, monkeypatch):
    texts = [
        None,
        "{",
        "null",
        "0",
        "-0",
        "1e-9",
        "1e999",
        "-1e999",
        '"0"',
        r'"\ud800"',
        "true",
        "[]",
        "[1]",
        "{}",
    ]
    texts += [
        '{"a.b": 1, "a": {"b": 2}}',
        '{"a": {"b": 1}, "a.b": 2}',
        '{"a": {"b": 3, "c": 0}, "a.b": [1]}',
    ]
    rows = [
        (i % 3 or None, left, right) for i, left in enumerate(texts) for right in texts
    ] * 2
    expected = [
        (key, *difference.values())
        for key, *pair in rows
        for difference in diff_json_strings(*pair)
    ]
    monkeypatch.setattr(json_documents, "_walk", None)
    pairs_df = spark.createDataFrame(rows, "id int, old string, new string")
    assert_same_rows(compare_documents(pairs_df, ["id"], "old", "new"), expected)


def test_tolerance_diff_reports_only_bundles_with_different_digests(spark, data_dir):
    differing_ids = {
        row.bundle_id for row in evidence.tolerance_diff(spark, data_dir).collect()
    }
    digests = (
        evidence.canonical_json(spark, data_dir)
        .toPandas()
        .pivot(index="bundle_id", columns="document_name", values="sha256")
    )
    assert differing_ids and differing_ids <= set(
        digests.index[digests.committed_metrics != digests.rebuilt_metrics]
    )


def test_tolerance_diff_reports_all_differences_per_bundle(spark, data_dir):
    expected = [
        (bundle["bundle_id"], *difference.values())
        for bundle in records(data_dir, "evidence_bundles")
        for difference in diff_json_strings(
            bundle["committed_metrics"], bundle["rebuilt_metrics"]
        )
    ]
    assert_same_rows(evidence.tolerance_diff(spark, data_dir), expected)


def test_only_malformed_documents_fall_back_to_python(spark, monkeypatch):
    monkeypatch.setattr(json_documents, "_tidy_text", '"seen by Python"'.format)
    well_formed = [' {"a":[1]}', "null", "[]"]
    malformed = ['{"a":1,"a":2}', "{} x", '{},"x"] y', "1,2", "", "{"]
    texts_df = spark.createDataFrame(
        [(text,) for text in [*well_formed, *malformed, None]], "text string"
    )
    parsed_df = texts_df.select(
        json_documents.parse_document("text").alias("parsed")
    ).selectExpr("to_json(parsed)")
    assert [text for (text,) in parsed_df.collect()] == [
        *map(str.strip, well_formed),
        *['"seen by Python"'] * len(malformed),
        None,
    ]


def test_publishes_only_manifest_files_from_valid_bundles(spark, data_dir, tmp_path):
    manifests = [
        manifest(
            make_manifest_entry("a/f.png"),
            make_manifest_entry("a/f.png", path="a//f.png"),
            make_manifest_entry("empty"),
            path="./r.html",
        ),
        manifest(),
        manifest(make_manifest_entry("lost")),
        manifest() | {"artifact": make_manifest_entry("r.html")},
        manifest(make_manifest_entry("n.ipynb", path="a/../n.ipynb")),
        manifest(make_manifest_entry("n.ipynb")),
    ]
    input_dir = write_bundles(data_dir, tmp_path / "in", manifests)
    output_dir = str(tmp_path / "out")
    rejections = enumerate(
        ["unverified", "no_asset_list", "unsafe_path", "notebook"], start=2
    )
    expected = [(0, "published", "r.html", 3, 10), (1, "published", "r.html", 1, 4)]
    expected += [
        (bundle_id, status, None, None, None) for bundle_id, status in rejections
    ]
    assert_same_rows(
        evidence.evidence_publish(
            spark, input_dir, output_dir, commit="e" * 40, deploy=True
        ),
        expected,
    )

    run = get_latest_run(spark, output_dir)
    expected_files = [(0, "a/f.png"), (0, "empty"), (0, "r.html"), (1, "r.html")]
    assert_same_rows(
        run.read("files"),
        [(bundle_id, path, FILES[path]) for bundle_id, path in expected_files],
    )
    expected_manifests = [
        (bundle_id, "manifest.json", json.dumps(manifests[bundle_id]).encode())
        for bundle_id in (0, 1)
    ]
    assert_same_rows(run.read("manifests"), expected_manifests)
    expected_record = {
        "commit": "e" * 40,
        "deploy": True,
        "manifest_path": "manifest.json",
        "page_path": "r.html",
    }
    build_records = [
        json.loads(row.payload) for row in run.read("build_records").collect()
    ]
    assert build_records == [expected_record | {"schema_version": 1}] * 2

    for invalid_output_dir in (output_dir, f"file:{tmp_path}/other/../in/public"):
        with pytest.raises(ValueError, match="output folder"):
            evidence.evidence_publish(spark, input_dir, invalid_output_dir)
    with pytest.raises(ValueError, match="commit"):
        evidence.evidence_publish(spark, input_dir, commit="E" * 40)
