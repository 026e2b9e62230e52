"""Loading the star: versioned loads, integrity and round trip."""

import os
import tempfile

from vitalcube.plans import warehouse as jobs
from vitalcube.sources import warehouse


def test_reload_replaces_for_readers_and_keeps_old_load(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="warehouse-"), "star")
    first = jobs.star_etl(spark, root, warehouse_root=target)
    n_first = first.count()
    loads_before = os.listdir(os.path.join(target, warehouse.LOADS))
    second = jobs.star_etl(spark, root, warehouse_root=target, preprocess=False)
    loads_after = os.listdir(os.path.join(target, warehouse.LOADS))
    assert len(loads_before) == 1 and len(loads_after) == 2
    current = warehouse.current_root(spark, target)
    assert os.path.basename(current) == max(loads_after)
    # Without cleaning every input row is kept, so the newer load is larger.
    flat = jobs.flatten_stored_star(spark, target)
    assert flat.count() == second.count() > n_first
    checks = {(r.table_name, r.check): r.bad_keys for r in jobs.stored_star_integrity(spark, target).collect()}
    assert len(checks) == 11 and all(v == 0 for v in checks.values())


def test_uncommitted_load_is_not_read(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="warehouse-"), "star")
    jobs.star_etl(spark, root, warehouse_root=target)
    committed = warehouse.current_root(spark, target)
    os.makedirs(warehouse.new_load_dir(target))
    assert warehouse.current_root(spark, target) == committed
