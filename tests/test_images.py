"""The store of product images."""

from __future__ import annotations

import hashlib
import os

from comanda.sources.images import file_name, store_images, stored_images

KIND = "clave string, seq long, peticion_id string, mime string, imagen binary"


def test_later_images_replace_stored_ones(spark, scratch_dir):
    # Made-up images.
    long_key = "L-" + "ñ" * 300 + ".png"
    first = [("L-a.png", 1, "p1", "image/png", b"one"), ("L-a.png", 2, "p2", "image/png", b"two"), ("../L-b.jpg", 3, "p3", "image/jpeg", b""), (long_key, 4, "p4", "image/png", b"x")]
    second = [("L-a.png", 1, "p5", "image/png", b"three"), ("L-c.png", 9, "p6", "image/png", b"new")]
    for run in (first, second, second, []):
        store_images(spark, scratch_dir, spark.createDataFrame(run, KIND))
    want = {"L-a.png": ("p5", b"three"), "../L-b.jpg": ("p3", b""), long_key: ("p4", b"x"), "L-c.png": ("p6", b"new")}
    got = stored_images(spark, scratch_dir).collect()
    assert len(got) == 4 and {r.clave: (r.peticion_id, r.bytes, r.sha256) for r in got} == {
        k: (p, len(b), hashlib.sha256(b).hexdigest()) for k, (p, b) in want.items()}
    folder = os.path.join(scratch_dir, "archivos")
    assert {n: open(os.path.join(folder, n), "rb").read() for n in os.listdir(folder)} == {file_name(k): b for k, (_, b) in want.items()}
