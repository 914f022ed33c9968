import pytest

from lakemirror import Mirror
from lakemirror.cli import JOBS, main
from tests.support.rows import NOON, assert_rows, columns, table, write_export


@pytest.fixture
def export(tmp_path):
    data_dir = tmp_path / "lake" / "t1"
    data_dir.mkdir(parents=True)
    (data_dir / "f").write_text("1,one\n2,two\n")
    table_def = table(
        location=str(data_dir), cols=columns(id="int", word="string"), partition_keys=[]
    )
    listing = [{"path": str(data_dir / "f"), "size": 12, "modified": NOON}]
    return write_export(
        tmp_path / "export", catalog_tables=[table_def], storage_objects=listing
    )


def test_sync_and_then_read(spark, export, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    mirror_dir = str(tmp_path / "mirror")
    output_dir = str(tmp_path / "saved")
    settings_path.write_text(
        'default_namespace = "landing"\nwarehouse_db = "dw"\nintegration = "reader"\n'
    )

    main(
        [
            "initial_sync",
            export,
            "--out-dir",
            mirror_dir,
            "--settings",
            str(settings_path),
        ]
    )
    assert "dw__t1" in capsys.readouterr().out
    assert_rows(
        Mirror.open(spark, mirror_dir).roots.select("target_namespace", "root_name"),
        [("landing", "dw__t1")],
    )

    main(["read", mirror_dir, "sales", "t1", "--save", output_dir])
    assert_rows(spark.read.parquet(output_dir), [(1, "one"), (2, "two")])
    main(["sql", mirror_dir, "select upper(word) from `sales.t1` where id = 2"])
    assert "TWO" in capsys.readouterr().out

    (tmp_path / "lake" / "t1" / "late").write_text("3,three\n")
    main(["touch", mirror_dir, "Sales.T1"])
    main(
        [
            "sql",
            mirror_dir,
            "select upper(word) from t1 where id = 3",
            "--database",
            "sales",
        ]
    )
    assert "THREE" in capsys.readouterr().out
    main(
        [
            "quarantine",
            mirror_dir,
            str(tmp_path / "records"),
            "--save",
            str(tmp_path / "summary"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "summary")),
        [("sales", "t1", "accepted", None, 3)],
    )
    main(["verify", mirror_dir, "--save", str(tmp_path / "damaged")])
    assert spark.read.parquet(str(tmp_path / "damaged")).isEmpty()


def test_unused_lists_data_superseded_by_later_run(spark, export, tmp_path, capsys):
    mirror_dir = str(tmp_path / "mirror")
    main(["initial_sync", export, "--out-dir", mirror_dir])
    main(["refresh_file_manifest", export, "--out-dir", mirror_dir])
    capsys.readouterr()

    main(["unused", mirror_dir, "--keep-versions", "1"])
    (unused_path,) = capsys.readouterr().out.splitlines()
    assert "/data/files-" in unused_path


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('integration = "reader"', "default namespace"),
        ('default_namespace = "public"', "root mode"),
        (
            'default_namespace = "public"\nintegration = "reader"\ncolumn_casing = "title"',
            "column casing",
        ),
        ("colour = 1", "colour"),
    ],
)
def test_invalid_settings_are_rejected(tmp_path, capsys, text, complaint):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(text)
    with pytest.raises(SystemExit):
        main(["sync_catalog", str(tmp_path), "--settings", str(settings_path)])
    assert complaint in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
