-- uses: declared_edges
WITH desired AS (SELECT * EXCLUDE (side) FROM declared_edges WHERE side = 'desired'),
     recorded AS (SELECT * EXCLUDE (side) FROM declared_edges WHERE side = 'recorded')
SELECT *, 'remove' AS action, 1 AS phase FROM (FROM recorded EXCEPT FROM desired)
UNION ALL
SELECT *, 'add', 2 FROM (FROM desired EXCEPT FROM recorded)
