"""Tests for file-based jobs. All bundles built here are synthetic, and some are deliberately invalid."""

import json
import posixpath
import re
from collections import defaultdict
from pathlib import Path

import pytest

from fairfold.errors import VerificationError
from fairfold.operators import stock
from fairfold.plans import evidence, portable, site
from fairfold.sources import bulky_rows, loose_files
from fairfold.sources.results import get_latest_run
from fairfold.sources.tables import EVIDENCE_FILES
from tests.support import assert_same_rows, records, write_test_table
from tests.test_evidence import FILES, make_manifest_entry, manifest, sha256

UNUSUAL_NAMES = [
    "_hidden",
    ".dot/é 語+%20.gz",
    "a:b\\c*[x]",
    "Case",
    "case",
    "deep/" * 9 + "end",
]
INVALID_NAMES = {
    "a//b": "bad_segment",
    "../up": "bad_segment",
    "nul\0": "bad_character",
    "x" * 256: "too_long",
}


def read_folder_contents(folder: str | Path) -> dict[str, bytes]:
    root = Path(str(folder).removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def write_edge_case_bundles(data_dir: str, folder: Path) -> str:
    """Write the sample bundles plus three edge cases: unusual names, an overlong name and a file/directory conflict."""
    assets = {-1: UNUSUAL_NAMES, -2: ["x" * 256], -3: ["r.html/under"]}
    bundles = records(data_dir, "evidence_bundles")
    files = records(data_dir, "evidence_files")
    for bundle_id, names in assets.items():
        bundles.append(
            {
                "bundle_id": bundle_id,
                "manifest": json.dumps(
                    manifest(*(make_manifest_entry("empty", path=n) for n in names))
                ),
            }
        )
        payloads = FILES | dict.fromkeys([*names, *INVALID_NAMES], b"")
        files += [
            {"bundle_id": bundle_id, "file_path": path, "payload": payload}
            for path, payload in payloads.items()
        ]
    write_test_table(data_dir, "evidence_bundles", bundles, folder)
    write_test_table(
        data_dir, "model_artifacts", records(data_dir, "model_artifacts"), folder
    )
    return write_test_table(data_dir, "evidence_files", files, folder)


def parse_manifest_entries(text: str | None) -> list[tuple[str, dict, bool]]:
    """Return (normalized path, entry, whether to check its size) for each manifest entry with a valid path."""

    def get_field(obj: object, key: str) -> object:
        return obj.get(key) if isinstance(obj, dict) else None

    try:
        document = json.loads(text or "")
    except ValueError:
        return []
    assets = get_field(page := get_field(document, "artifact"), "assets")
    entries = [
        get_field(get_field(document, "source"), "notebook"),
        page,
        *(assets if isinstance(assets, list) else []),
    ]
    normalized = [
        (posixpath.normpath(entry["path"]), entry, i > 0)
        for i, entry in enumerate(entries)
        if type(get_field(entry, "path")) is str
    ]
    return [
        ("" if path == "." else path, *rest)
        for path, *rest in normalized
        if path.split("/")[0] not in ("", "..")
    ]


def test_exported_bundle_inventory_matches_in_memory_reference(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(loose_files, "EXTRA_FOLDERS", 60)
    folder = write_edge_case_bundles(data_dir, tmp_path / "in")
    output_dir = str(tmp_path / "out put")
    report = evidence.evidence_folder_stocktake(spark, folder, output_dir)
    path_errors = INVALID_NAMES | {"r.html/under": "under_a_file"}
    payloads = {
        (file["bundle_id"], file["file_path"]): file["payload"]
        for file in records(folder, "evidence_files")
    }
    exported = {
        key: payload
        for key, payload in payloads.items()
        if payload is not None and key[1] not in path_errors
    }
    run = get_latest_run(spark, output_dir)
    assert read_folder_contents(run.path("bundles")) == {
        "%d/%s" % key: payload for key, payload in exported.items()
    }
    assert_same_rows(
        run.read("skipped"),
        [
            (*key, path_errors.get(key[1], "no_payload"))
            for key in payloads.keys() - exported
        ],
    )

    entries, expected = defaultdict(list), []
    for bundle in records(folder, "evidence_bundles"):
        for path, entry, has_size in parse_manifest_entries(bundle["manifest"]):
            entries[bundle["bundle_id"], path].append((entry, has_size))
    for key, payload in exported.items():
        checks = {
            "unlisted": key not in entries,
            "hash_differs": any(
                entry.get("sha256") != sha256(payload)
                for entry, _ in entries.get(key, [])
            ),
            "size_differs": any(
                check_size and entry.get("bytes") != len(payload)
                for entry, check_size in entries.get(key, [])
            ),
        }
        expected.append(
            (
                *key,
                len(payload),
                sha256(payload),
                next(filter(checks.get, checks), "ok"),
            )
        )
    assert_same_rows(
        report,
        expected + [(*key, None, None, "missing") for key in entries.keys() - exported],
    )
    folder_report = evidence.evidence_verify(
        spark, data_dir, folder=run.path("bundles")
    )
    assert_same_rows(folder_report, evidence.evidence_verify(spark, data_dir))


def test_folder_manifest_detects_added_removed_and_modified_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stock, "MANIFEST_FILES", 3)
    folder = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    files = {(7, name): name.encode() for name in UNUSUAL_NAMES} | {
        (None, "_SUCCESS"): b"",
        (None, "07/x"): b"1",
        (None, "8"): b"",
    }
    for (bundle_id, name), payload in files.items():
        (path := folder / str(bundle_id or "") / name).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_bytes(payload)
    manifest_df = evidence.file_manifest(spark, "", output_dir, folder=str(folder))
    assert_same_rows(
        manifest_df,
        [(*key, sha256(payload), len(payload)) for key, payload in files.items()],
    )
    written = {
        name: json.loads(text)
        for name, text in read_folder_contents(
            get_latest_run(spark, output_dir).path("manifests")
        ).items()
    }
    assert set(written) == {"7.json", "7.1.json", "unbundled.json"}
    assert written["unbundled.json"]["files"][0] == {
        "bytes": 1,
        "path": "07/x",
        "sha256": sha256(b"1"),
    }

    def verify_folder():
        return evidence.evidence_folder_stocktake(
            spark, "", folder=str(folder), manifests=output_dir, check=True
        )

    assert verify_folder().count() == len(files)
    (folder / "7/case").write_bytes(b"CASE")
    (folder / "7/new").write_bytes(b"")
    (folder / "7/Case").unlink()
    with pytest.raises(VerificationError, match="7/Case.*missing"):
        verify_folder()
    changes = evidence.evidence_folder_stocktake(
        spark, "", folder=str(folder), manifests=output_dir
    ).filter("status != 'ok'")
    assert dict(changes["file_path", "status"].collect()) == {
        "case": "hash_differs",
        "new": "unlisted",
        "Case": "missing",
    }
    with pytest.raises(ValueError, match="inside"):
        evidence.file_manifest(spark, "", str(folder / "out"), folder=str(folder))


def test_hashes_file_over_two_gigabytes(spark, tmp_path):
    with open(tmp_path / "zeros", "wb") as file:
        file.truncate(2**31)
    digest = "a7c744c13cc101ed66c29f672f92455547889cc586ce6d44fe76ae824958ea51"
    assert_same_rows(
        loose_files.hash_files(spark, str(tmp_path)), [("zeros", digest, 2**31)]
    )


def test_site_contains_only_verified_bundles_and_latest_model(
    spark, data_dir, tmp_path
):
    folder = write_edge_case_bundles(data_dir, tmp_path / "in")
    output_dir = str(tmp_path / "out")
    contents = site.static_site_release(
        spark, folder, output_dir, commit="e" * 40, deploy=True
    )
    run = get_latest_run(spark, output_dir)
    statuses = dict(
        evidence.evidence_publish(spark, folder).select("bundle_id", "status").collect()
    )
    statuses |= {-2: "too_long", -3: "under_a_file"}
    assert dict(run.read("left_out").collect()) == {
        key: status for key, status in statuses.items() if status != "published"
    }

    valid_ids = {
        row.model_id
        for row in portable.artifact_validation(spark, folder)
        .filter("status = 'ok'")
        .collect()
    }
    models = [
        model
        for model in records(folder, "model_artifacts")
        if model["model_id"] in valid_ids
    ]
    latest_model = max(
        models, key=lambda model: (model["published_at"], model["model_id"])
    )
    payloads = {
        (file["bundle_id"], file["file_path"]): file["payload"]
        for file in records(folder, "evidence_files")
    }
    expected = {"model.json": ("model", None, latest_model["artifact"].encode())}
    for bundle in records(folder, "evidence_bundles"):
        if statuses[key := bundle["bundle_id"]] == "published":
            expected[f"manifests/{key}.json"] = (
                "manifest",
                key,
                bundle["manifest"].encode(),
            )
            for i, (path, *_) in enumerate(
                parse_manifest_entries(bundle["manifest"])[1:]
            ):
                expected.setdefault(
                    f"bundles/{key}/{path}",
                    ("figure" if i else "page", key, payloads[key, path]),
                )

    written = read_folder_contents(run.path("site"))
    build_info, model_info = (
        json.loads(written.pop(f"{name}-provenance.json"))
        for name in ("build", "model")
    )
    assert (
        written == {path: payload for path, (*_, payload) in expected.items()}
        and "bundles/-1/_hidden" in written
    )
    assert model_info == {
        "model_id": latest_model["model_id"],
        "sha256": sha256(written["model.json"]),
    }
    assert (
        build_info["schema_version"],
        build_info["commit"],
        build_info["deploy"],
    ) == (1, "e" * 40, True)
    expected_rows = [
        (path, role, key, len(payload), sha256(payload))
        for path, (role, key, payload) in expected.items()
    ]
    assert_same_rows(
        contents,
        expected_rows
        + [
            (f"{name}-provenance.json", "record", *[None] * 3)
            for name in ("build", "model")
        ],
    )
    with pytest.raises(ValueError, match="output folder"):
        site.static_site_release(spark, folder, output_dir)


def test_empty_site_contains_only_build_provenance(spark, data_dir, tmp_path):
    for table in ("evidence_bundles", "evidence_files", "model_artifacts"):
        write_test_table(data_dir, table, [], tmp_path)
    assert [
        row.site_path
        for row in site.static_site_release(spark, str(tmp_path)).collect()
    ] == ["build-provenance.json"]


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_does_not_shuffle_payloads_with_broadcast_disabled(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(bulky_rows, "FEW_REPEATS", 0)
    files = records(data_dir, "evidence_files")
    folder = write_test_table(
        data_dir, "evidence_files", files + files[::3], tmp_path / "in put"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        deduplicated_df = bulky_rows.deduplicate_by_key(
            bulky_rows.with_row_location(EVIDENCE_FILES.scan(spark, folder)),
            stock.FILE_KEY,
        )
        deduplicated_df.explain("formatted")
        assert_same_rows(deduplicated_df, [file.values() for file in files])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert (
        exchange_inputs
        and "payload" not in "".join(exchange_inputs)
        and "Broadcast" not in plan
    )
