-- Distinct live billing lines that have a header, with its columns.
-- uses: live_lines, live_headers
SELECT l.*, h.* EXCLUDE (src, vbeln, mandt, loaded_at), h.loaded_at AS header_loaded_at
FROM live_lines l JOIN live_headers h USING (src, vbeln)
