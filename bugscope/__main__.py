from bugscope.cli import main

main()
