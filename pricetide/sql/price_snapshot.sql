SELECT * FROM history WHERE date = DATE '2026-11-25'
