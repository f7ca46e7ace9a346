import glob
import os

from wordloom.plans import monitoring as mon
from wordloom.sources.tables import read_table


def _read_run_files(folder):
    out = {}
    for run_dir in sorted(glob.glob(os.path.join(folder, "run_id=*"))):
        run = int(run_dir.split("=")[-1])
        lines = []
        for part in sorted(glob.glob(os.path.join(run_dir, "part-*"))):
            with open(part) as fh:
                lines.extend(fh.read().splitlines())
        out[run] = lines
    return out


def test_cpu_export_is_sorted_fixed_width_and_replaced(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    tables = [read_table(spark, root, t) for t in ("experiment", "experiment_run", "experiment_event")]
    prof = mon.cpu_profile(*tables)
    out = str(tmp_path / "cpu")
    mon.export_profile(prof, mon.CPU_LINE, out)
    mon.export_profile(prof, mon.CPU_LINE, out)
    files = _read_run_files(out)
    assert all(len(glob.glob(f"{d}/part-*")) == 1 for d in glob.glob(f"{out}/run_id=*"))
    counts = {r.run_id: r["count"] for r in prof.groupBy("run_id").count().collect()}
    assert {k: len(v) for k, v in files.items()} == counts
    for lines in files.values():
        keys = [(ln[:30].rstrip(), float(ln[30:40])) for ln in lines]
        assert keys == sorted(keys)
        assert all(len(ln) >= 60 and ln[30:40].strip() for ln in lines)
