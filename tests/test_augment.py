"""Picture operations against plain definitions, and the jobs built on them."""

import numpy as np
import pytest
from cairn.plans import raster, video


def test_raster_variants(spark, small):
    pads = {r.tile_id: np.array(r.pixels).reshape(r.height, r.width) for r in raster.pad(spark, small).collect()}
    rows = raster.augment_tiles(spark, small).collect()
    assert len(rows) == 5 * len(pads)
    for r in rows:
        got, p = np.array(r.pixels).reshape(r.height, r.width), pads[r.tile_id]
        if r.variant < 3:
            np.testing.assert_array_equal(got, [p[:, ::-1], p[::-1], p[::-1, ::-1]][r.variant])
        elif r.variant == 4:
            assert got.shape == (int(1.5 * p.shape[0]), int(1.5 * p.shape[1]))


def test_video_variants_and_rerun(spark, small):
    first = video.augment_dataset(spark, small).collect()
    split = {r.image_id: r.split for r in video.class_split(spark, small).collect()}
    assert len(first) == sum(3 if s == "train" else 1 for s in split.values())
    for r in first:
        p = np.array(r.pixels).reshape(r.height, r.width, 3)
        assert len(r.squares) == (0 if r.variant == "original" else 3) and (r.brightness is None) == (r.variant != "color_cut")
        assert all((p[s.y:s.y + s.side, s.x:s.x + s.side] == 0).all() for s in r.squares)
        assert r.variant != "gray_cut" or (p == p[:, :, :1]).all()
    assert sorted(map(str, video.augment_dataset(spark, small).collect())) == sorted(map(str, first))
