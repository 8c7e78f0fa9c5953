"""The build files in this module are synthetic test data; some contain invalid UTF-8."""

import json

from flowgauge.scans.builds import container_user_check, dependency_inventory
from tests.support import read_report_lines, write_table


def build_files(path: str, contents: dict[str, str | bytes]) -> list[dict]:
    encoded = {
        commit: text.encode() if isinstance(text, str) else text
        for commit, text in contents.items()
    }
    return [
        {"commit_sha": commit, "file_path": path, "file_bytes": content}
        for commit, content in encoded.items()
    ]


def test_container_user_check_uses_last_user_instruction(spark, tmp_path):
    dockerfiles = {
        "dropped": "USER root\r\xa0 user app\t\r\n# USER root",
        "regained": "USER app\nUser ROOT ",
        "by group": "USER  0 :0",
        "none": "USER\tapp\nUSER \nUSERS app",
        "empty": "",
        "binary": b"USER app\n\xff",
    }
    write_table(
        tmp_path, "repo_files", [{"commit_sha": "no build"}, {"commit_sha": "empty"}]
    )
    rows = build_files("Dockerfile", dockerfiles) + build_files(
        "app/Dockerfile", {"elsewhere": "USER app"}
    )
    assert sorted(
        container_user_check(
            spark, write_table(tmp_path, "build_files", rows)
        ).collect()
    ) == [
        ("binary", 0, None, "unreadable", "FAIL", False),
        ("by group", 1, "USER  0 :0", "other_user", "PASS", True),
        ("dropped", 2, "user app", "other_user", "PASS", False),
        ("elsewhere", 0, None, "no_dockerfile", "FAIL", False),
        ("empty", 0, None, "no_user", "FAIL", False),
        ("no build", 0, None, "no_dockerfile", "FAIL", False),
        ("none", 0, None, "no_user", "FAIL", False),
        ("regained", 2, "User ROOT", "root", "FAIL", False),
    ]


def test_packages_are_listed_verbatim_and_grouped_by_commit(spark, tmp_path):
    contents = {
        "a": " My_Lib == 1.0 # why==\r\n\r # note\nother>=2\n==",
        "binary": b"lib==1\xff",
        "empty": "# none",
    }
    data_dir = write_table(
        tmp_path, "build_files", build_files("requirements.txt", contents)
    )
    assert sorted(
        dependency_inventory(spark, data_dir, tmp_path / "out").collect()
    ) == [
        ("a", 1, "My_Lib", "1.0 # why==", True, "SPDXRef-Package-my-lib"),
        ("a", 4, "other>=2", "unpinned", False, "SPDXRef-Package-other>=2"),
        ("a", 5, "", "", True, "SPDXRef-Package-"),
    ]
    (sbom,) = map(
        json.loads, read_report_lines(spark, tmp_path / "out", "sbom.spdx.json")
    )
    assert (sbom["spdxVersion"], sbom["name"]) == ("SPDX-2.3", "a")
    assert [package["name"] for package in sbom["packages"]] == [
        "My_Lib",
        "other>=2",
        "",
    ]
