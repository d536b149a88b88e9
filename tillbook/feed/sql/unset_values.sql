SELECT unnest(['null', 'false', '0', '0.0', '""', '[]', '{}', '"0000-00-00 00:00:00"'])
