SELECT * FROM ($answer_plan_requests)
