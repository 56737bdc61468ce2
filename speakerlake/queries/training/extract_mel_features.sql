-- The Fourier coefficients by their definition, one sum each, with no fast transform.
-- Uses: readable_audio
WITH samples AS (
    SELECT path::BIGINT AS example_id, sample_rate, channels, n_frames, sample_rate // 10 AS n,
        [(('0x' || pair[3:4] || pair[1:2])::INT + 32768) % 65536 - 32768
            FOR pair IN regexp_extract_all(hex(pcm), '....')] AS values
    FROM readable_audio
    WHERE kind = 'example' AND duration_ms >= 100
),
frames AS (
    SELECT example_id, sample_rate, n, n_frames, place // channels AS frame, avg(value) AS value
    FROM (SELECT * EXCLUDE (values), unnest(values) AS value, unnest(range(len(values))) AS place
          FROM samples)
    GROUP BY ALL
),
windows AS (
    SELECT example_id, sample_rate, n, first,
        list(value * (0.5 - 0.5 * cos(2 * pi() * (frame - first) / n)) ORDER BY frame) AS tapered
    FROM (SELECT *, (frame // (n // 2) - unnest([0, 1, 2])) * (n // 2) AS first FROM frames)
    WHERE first >= 0 AND frame < first + n AND first + n <= n_frames
    GROUP BY ALL
),
waves AS (
    SELECT n, k,
        [cos(2 * pi() * j * k / n) FOR j IN range(n)] AS cosines,
        [sin(2 * pi() * j * k / n) FOR j IN range(n)] AS sines
    FROM (SELECT n, unnest(range(n // 2 + 1)) AS k FROM (SELECT DISTINCT n FROM samples))
),
bands AS (
    SELECT band::INT AS band, corners[band] AS low, corners[band + 1] AS peak,
        corners[band + 2] AS high
    FROM (SELECT [700 * (exp(c / 81 * ln(1 + 8000 / 700)) - 1) FOR c IN range(82)] AS corners,
          unnest(range(1, 81)) AS band)
),
powers AS (
    SELECT example_id, sample_rate, first, list((
        list_dot_product(tapered, cosines) ** 2 + list_dot_product(tapered, sines) ** 2
    ) / n ** 2 ORDER BY k) AS spectrum
    FROM windows JOIN waves USING (n)
    GROUP BY ALL
),
triangles AS (
    SELECT sample_rate, band,
        [greatest(0, least((10 * k - low) / (peak - low), (high - 10 * k) / (high - peak)))
            FOR k IN range(sample_rate // 20 + 1)] AS weights
    FROM (SELECT DISTINCT sample_rate FROM samples) JOIN bands ON low < sample_rate / 2
)
SELECT example_id, band, avg(level) AS mean_level, stddev_pop(level) AS sd_level
FROM (
    SELECT example_id, band, ln(1 + list_dot_product(spectrum, weights)) AS level
    FROM powers JOIN triangles USING (sample_rate)
)
GROUP BY ALL
