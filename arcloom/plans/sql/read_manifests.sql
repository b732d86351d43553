WITH
-- include manifest_catalogue
SELECT * FROM catalogue
