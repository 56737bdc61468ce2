-- Descending the trees finds what comparing whole manifests finds.
-- Uses: diff_versions
SELECT * FROM diff_versions
