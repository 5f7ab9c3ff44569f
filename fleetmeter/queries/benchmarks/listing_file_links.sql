WITH icons (icon, extensions) AS (
    VALUES ('pdf', 'pdf'), ('word', 'doc docx'), ('excel', 'xls xlsx'), ('csv', 'csv'), ('powerpoint', 'ppt pptx'),
           ('alt', 'txt rtf md'), ('image', 'jpg jpeg png gif bmp svg'), ('archive', 'zip rar tar gz 7z'),
           ('audio', 'mp3 wav ogg'), ('video', 'mp4 avi mov wmv flv'),
           ('code', 'html css js php py java c cpp h rb json xml sql sh bash')
), files AS (
    SELECT path, CASE WHEN contains(name, '.') THEN lower(string_split(name, '.')[-1]) ELSE '' END AS extension
    FROM listed_keys
    WHERE name != ''
)
SELECT path, 'https://results.example.test/' || path AS url, extension, concat_ws('-', 'fa-file', icon) AS icon
FROM files
LEFT JOIN (SELECT icon, unnest(string_split(extensions, ' ')) AS extension FROM icons) USING (extension)
