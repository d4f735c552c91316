-- Permit descriptions with encoding and markup artefacts removed.
SELECT source_file, line_no,
       regexp_replace(replace(replace(replace(replace(replace(DESCRIPTION, chr(146), ''''), '&amp;', '&'),
           chr(10), ' '), '<br />', ''), chr(0), ' '), '^\s+|\s+$', '', 'g') AS description
FROM permit_extract
