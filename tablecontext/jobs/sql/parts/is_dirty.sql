-- Whether `text` holds a leaked envelope or escaped JSON.
(contains(text, 'html_base64') OR contains(text, '"tenant_id"') OR contains(text, '\"'))
