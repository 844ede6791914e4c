"""Regrid polar sweeps onto latitude-longitude grids. Distances are Euclidean in unscaled degrees.

``nearest``   nearest-gate regridding within a fixed radius, in pure Spark SQL
``fields``    linear, adaptive-nearest and combined interpolation; routes sweeps to ``whole`` or ``split`` by size
``whole``     interpolates sweeps that fit in a single task
``split``     interpolates larger sweeps block by block
``methods``   the logic specific to each of the three interpolation methods

``tasks``, ``search`` and ``triangles`` contain array helpers shared by ``whole`` and ``split``. The helpers in
``blocks``, ``halos`` and ``findings`` are used only by ``split``.
"""
