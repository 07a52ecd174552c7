"""DuckDB statements that state what the image jobs return."""

IMAGE_TENSOR_READ_SQL = r"""
SELECT image_id, split, label, pixels FROM images
WHERE pixels IS NOT NULL AND len(pixels) = 3072 AND label BETWEEN 0 AND 9
"""

IMAGE_NORMALIZE_SQL = r"""
SELECT image_id, label, list_transform(pixels, lambda x: ((x::DOUBLE / 255.0 - 0.5) / 0.5)::FLOAT) AS pixels FROM images
WHERE pixels IS NOT NULL AND len(pixels) = 3072 AND label BETWEEN 0 AND 9
"""

IMAGE_CLASS_BALANCE_SQL = r"""
SELECT split, label, count(*) AS rows, count(*) FILTER (WHERE pixels IS NOT NULL AND len(pixels) = 3072) AS valid
FROM images GROUP BY split, label
"""
