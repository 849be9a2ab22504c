"""Independent geometry answers from JTS, which ships inside PySpark's jars.

Used only by tests, on the driver through the Py4J gateway.
"""

from __future__ import annotations


class Jts:
    def __init__(self, spark):
        self.gw = spark.sparkContext._gateway
        self.jvm = spark._jvm
        self.geom = self.jvm.org.locationtech.jts.geom
        self.factory = self.geom.GeometryFactory()

    def _coords(self, ring):
        arr = self.gw.new_array(self.geom.Coordinate, len(ring))
        for i, p in enumerate(ring):
            arr[i] = self.geom.Coordinate(float(p[0]), float(p[1]))
        return arr

    def polygon(self, geometry):
        """A JTS MultiPolygon, None for null/empty, or 'bad' when JTS cannot even build it."""
        if geometry is None or len(geometry) == 0:
            return None
        try:
            polys = []
            for part in geometry:
                shell = self.factory.createLinearRing(self._coords(part[0]))
                holes = self.gw.new_array(self.geom.LinearRing, len(part) - 1)
                for i, h in enumerate(part[1:]):
                    holes[i] = self.factory.createLinearRing(self._coords(h))
                polys.append(self.factory.createPolygon(shell, holes))
        except Exception:
            return "bad"
        arr = self.gw.new_array(self.geom.Polygon, len(polys))
        for i, p in enumerate(polys):
            arr[i] = p
        return self.factory.createMultiPolygon(arr)

    def point(self, x, y):
        return self.factory.createPoint(self.geom.Coordinate(float(x), float(y)))

    def union(self, geoms):
        coll = self.gw.new_array(self.geom.Geometry, len(geoms))
        for i, g in enumerate(geoms):
            coll[i] = g
        return self.factory.createGeometryCollection(coll).union()
