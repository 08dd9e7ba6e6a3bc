-- uses: line_parameters
SELECT line_id, param_name, param_value FROM line_parameters WHERE channel = 'folder'
