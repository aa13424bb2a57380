WITH cut AS (
    SELECT *, nullif(strpos(html, '</head>'), 0) AS head_end, left(html, head_end - 1) AS head
    FROM (SELECT 'report_pages' AS page_table, report_id AS page_id, html FROM report_pages
          UNION ALL SELECT 'pages', page_id, html FROM pages)
)
SELECT page_table, page_id, if(head IS NULL, 'no_head', 'ok') AS status,
       len(regexp_extract_all(head, '(?is)<script\b[^>]*>.*?</script>'))::INT AS scripts_removed,
       regexp_replace(head, '(?is)<script\b[^>]*>.*?</script>', '', 'g') || substr(cut.html, head_end) AS html
FROM cut
